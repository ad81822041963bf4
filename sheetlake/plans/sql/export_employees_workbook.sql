select * from sheet_employees
