select customer_id, count(*) as n_rows, count(distinct order_id) as n_orders,
  sum(quantity) as total_quantity, avg(unit_price) as avg_unit_price, max(unit_price) as max_unit_price
from sheet_orders group by customer_id having count(*) >= 3
