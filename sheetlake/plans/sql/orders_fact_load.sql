with o as (
  select distinct order_id, customer_id, product_name, quantity, unit_price, order_date from sheet_orders
), t as (
  select *, trim(order_date) as t, count(*) over (partition by order_id) as versions,
    lower(trim(regexp_replace(product_name, '\s+', ' ', 'g'))) as clean
  from o
), p as (
  select product_id, product_name, lower(trim(regexp_replace(product_name, '\s+', ' ', 'g'))) as clean from sheet_products
), m as (
  select t.*,
    (select count(*) from p where p.product_name = t.product_name) as n_exact,
    (select min(product_id) from p where p.product_name = t.product_name) as exact_id,
    (select count(*) from p where p.clean = t.clean) as n_clean,
    (select min(product_id) from p where p.clean = t.clean) as clean_id,
    coalesce(
      case when regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(t, '%Y-%m-%d')::date end,
      case when regexp_matches(t, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') then try_strptime(t, '%d/%m/%Y')::date end,
      case when regexp_matches(t, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') then try_strptime(t, '%Y/%m/%d')::date end) as d
  from t
)
select order_id, customer_id, coalesce(exact_id, clean_id) as product_id, quantity, unit_price,
  quantity * unit_price as amount, d as order_date
from m
where versions = 1 and customer_id in (select customer_id from sheet_customers)
  and (n_exact = 1 or (n_exact = 0 and n_clean = 1))
  and quantity is not null and unit_price is not null and d is not null
