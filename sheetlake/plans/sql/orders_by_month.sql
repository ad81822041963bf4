with d as (select *, case when regexp_matches(trim(order_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(trim(order_date), '%Y-%m-%d')::date end as d from sheet_orders)
select date_trunc('month', d)::date as month, count(*) as n_rows, sum(quantity * unit_price) as value
from d where d is not null group by 1
