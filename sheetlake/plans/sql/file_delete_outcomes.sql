with ev as (select distinct * from folder_events),
p as (
  select *, lag(op) over (partition by filename order by event_ts, seq, event_id) as prev_op from ev
)
select event_id, filename, event_ts, coalesce(prev_op = 'put', false) as existed from p where op = 'delete'
