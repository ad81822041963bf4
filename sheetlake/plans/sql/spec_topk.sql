with t as (
  select customer_id, sum(quantity) as total_quantity from sheet_orders
  where customer_id is not null group by customer_id having sum(quantity) is not null
)
select row_number() over (order by total_quantity desc, customer_id)::int as rank, customer_id, total_quantity
from t order by total_quantity desc, customer_id limit 10
