with k as (
  select distinct lower(trim(email)) as email_key, customer_id from sheet_customers
  where email is not null and trim(email) <> ''
)
select email_key, count(*) as n_customers, list_sort(list(customer_id)) as customer_ids
from k group by email_key having count(*) >= 2
