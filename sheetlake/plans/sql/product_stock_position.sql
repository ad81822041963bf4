with s as (
  select product_id, sum(quantity_sold) as sold from sheet_sales where product_id is not null group by 1
)
select p.product_id, p.stock_quantity, coalesce(s.sold, 0)::bigint as sold,
  p.stock_quantity - coalesce(s.sold, 0) as remaining,
  p.stock_quantity - coalesce(s.sold, 0) < 0 as short
from sheet_products p left join s on p.product_id = s.product_id
