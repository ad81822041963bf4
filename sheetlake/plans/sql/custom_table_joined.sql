select o.order_id, o.quantity, o.unit_price, c.customer_name, c.region
from sheet_orders o left join sheet_customers c on o.customer_id = c.customer_id
