with staff as (
  select lower(trim(first_name)) as k, count(distinct department) as nd, min(department) as dept
  from sheet_employees group by 1
), s as (select lower(trim(salesperson)) as k, quantity_sold from sheet_sales)
select case when s.k is null or s.k = '' then 'no salesperson'
            when coalesce(staff.nd, 0) = 0 then 'unmatched'
            when staff.nd >= 2 then 'ambiguous'
            else staff.dept end as department_group,
  count(*) as n_sales, sum(s.quantity_sold) as units
from s left join staff on s.k = staff.k
group by 1
