select customer_id, customer_name, region from sheet_customers
