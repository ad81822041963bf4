with ev as (select distinct * from folder_events),
ranked as (
  select *, row_number() over (partition by filename order by event_ts desc, seq desc, event_id desc) as rn
  from ev
), last as (select * from ranked where rn = 1)
select filename, size_bytes as size, event_ts as modified, epoch_us(event_ts) / 1e6 as modified_epoch
from last where op = 'put'
