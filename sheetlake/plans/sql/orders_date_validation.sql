select case when order_date is null then 'null'
            when trim(order_date) = '' then 'blank'
            when (case when regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(order_date, '%Y-%m-%d')::date end) is not null then 'ok'
            when regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then 'invalid_date'
            else 'bad_format' end as reason,
  count(*) as n_rows
from sheet_orders group by 1
