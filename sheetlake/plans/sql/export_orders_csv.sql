select * from sheet_orders
