with d as (
  select *, case when regexp_matches(trim(sale_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(trim(sale_date), '%Y-%m-%d')::date end as d,
    case when lower(trim(region)) = '' then null else lower(trim(region)) end as region_key
  from sheet_sales
)
select region_key, date_trunc('month', d)::date as month, count(*) as n_rows,
  coalesce(sum(quantity_sold), 0)::bigint as units
from d where d is not null group by 1, 2
