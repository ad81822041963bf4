with ev as (select distinct * from folder_events)
select date_trunc('hour', event_ts) as hour,
  count(*) filter (where op = 'put') as puts,
  count(*) filter (where op = 'delete') as deletes,
  coalesce(sum(size_bytes) filter (where op = 'put'), 0)::bigint as bytes_put
from ev group by 1
