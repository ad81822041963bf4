select case when lower(trim(c.region)) = '' then null else lower(trim(c.region)) end as region_key,
  count(*) as n_rows, count(distinct o.customer_id) as n_customers,
  sum(case when o.quantity > 0 then o.quantity * o.unit_price end) as revenue
from sheet_orders o join sheet_customers c on o.customer_id = c.customer_id
group by 1
