select o.customer_id, count(*) as n_rows, count(distinct o.order_id) as n_orders
from sheet_orders o
where o.customer_id is not null
  and not exists (select 1 from sheet_customers c where c.customer_id = o.customer_id)
group by o.customer_id
