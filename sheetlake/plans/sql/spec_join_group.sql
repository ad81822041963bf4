select c.region, count(*) as n_rows, count(distinct o.customer_id) as n_customers,
  sum(o.quantity * o.unit_price) as revenue
from sheet_orders o join sheet_customers c on o.customer_id = c.customer_id
group by c.region
