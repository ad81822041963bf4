with cl as (
  select lower(trim(regexp_replace(product_name, '\s+', ' ', 'g'))) as c, count(*) as n
  from sheet_products group by 1
), o as (
  select product_name, lower(trim(regexp_replace(product_name, '\s+', ' ', 'g'))) as c,
    exists (select 1 from sheet_products p where p.product_name = sheet_orders.product_name) as is_exact
  from sheet_orders
)
select case when o.product_name is null then 'null'
            when o.is_exact then 'exact'
            when cl.n = 1 then 'cleaned'
            when cl.n > 1 then 'ambiguous'
            else 'none' end as match,
  count(*) as n_rows, count(distinct o.product_name) as n_names
from o left join cl on o.c = cl.c
group by 1
