with n as (select order_id, count(*) as n_rows from sheet_orders group by order_id having count(*) >= 2),
v as (select order_id, count(*) as n_versions from (select distinct * from sheet_orders) group by order_id)
select n.order_id, n.n_rows, v.n_versions, v.n_versions = 1 as exact_only from n join v using (order_id)
