select department, count(*) as headcount, count(salary) as n_salaries,
  avg(salary) as avg_salary, median(salary)::double as median_salary, max(salary) as max_salary
from sheet_employees group by department
