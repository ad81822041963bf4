with c as (
  select batch_id,
    coalesce(mime_type in ('application/vnd.openxmlformats-officedocument.spreadsheetml.sheet',
                           'application/vnd.ms-excel', 'text/csv', 'application/csv'), false)
      or ends_with(lower(filename), '.xlsx') or ends_with(lower(filename), '.xls')
      or ends_with(lower(filename), '.csv') as kept
  from uploaded_files
)
select batch_id, count(*) as selected, count(*) filter (where kept) as kept,
  count(*) - count(*) filter (where kept) as skipped,
  count(*) - count(*) filter (where kept) > 0 as warn
from c group by batch_id
