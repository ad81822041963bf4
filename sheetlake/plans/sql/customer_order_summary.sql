with o as (select distinct * from sheet_orders where customer_id is not null),
per as (
  select customer_id, count(distinct order_id) as n_orders, sum(quantity * unit_price) as value,
    min(case when regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(order_date, '%Y-%m-%d')::date end) as first_order, max(case when regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(order_date, '%Y-%m-%d')::date end) as last_order
  from o group by customer_id
)
select c.customer_id, coalesce(per.n_orders, 0) as n_orders, per.value, per.first_order, per.last_order
from sheet_customers c left join per on c.customer_id = per.customer_id
