with ev as (select distinct * from folder_events),
ranked as (
  select *, row_number() over (partition by filename order by event_ts desc, seq desc, event_id desc) as rn
  from ev
), last as (select * from ranked where rn = 1)
select e.filename,
  count(*) filter (where e.op = 'put') as n_puts,
  count(*) filter (where e.op = 'delete') as n_deletes,
  min(e.event_ts) filter (where e.op = 'put') as first_put,
  max(e.event_ts) as last_event,
  any_value(l.op) = 'put' as present
from ev e join last l using (filename) group by e.filename
