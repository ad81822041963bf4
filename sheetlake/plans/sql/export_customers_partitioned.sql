select * from sheet_customers
