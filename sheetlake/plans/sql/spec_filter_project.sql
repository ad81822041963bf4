select order_id, customer_id, quantity, unit_price from sheet_orders
where quantity >= 5 and unit_price < 100
