select p.category, sum(s.quantity_sold) as units, sum(s.quantity_sold * p.price) as value,
  count(distinct s.product_id) as n_products
from sheet_sales s join sheet_products p on s.product_id = p.product_id
group by p.category
