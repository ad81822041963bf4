with c as (select brand, count(*) as n from sheet_products where brand is not null group by brand)
select row_number() over (order by n desc, brand)::int as rank, brand, n from c
order by n desc, brand limit 10
