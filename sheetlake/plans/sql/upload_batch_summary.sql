with named as (
  select *, regexp_extract(filename, '([^/]*)$', 1) as stored_name
  from uploaded_files
), checked as (
  select *,
    case when regexp_matches(stored_name, '(?s)^.+\.[^.]+$')
         then lower(regexp_extract(stored_name, '(?s)^.+(\.[^.]+)$', 1)) end as extension,
    coalesce(size_bytes, octet_length(content)) as size
  from named
), outcome as (
  select *,
    case when extension is null or extension not in ('.csv', '.xlsx', '.xls') then 'rejected'
         when size > 104857600 then 'rejected'
         when content is null then 'failed'
         else 'accepted' end as status,
    case when extension is null or extension not in ('.csv', '.xlsx', '.xls') then 'Invalid file type: ' || filename
         when size > 104857600 then 'File too large: ' || filename
         when content is null then 'Failed to process: ' || filename end as message
  from checked
)
select batch_id,
  count(*) as total_files,
  count(*) filter (where status = 'accepted') as total_uploaded,
  coalesce(list(message order by batch_pos) filter (where message is not null), []::varchar[]) as errors,
  count(*) filter (where status = 'accepted') > 0 as ok,
  coalesce(list(stored_name order by batch_pos) filter (where status = 'accepted'), []::varchar[]) as uploaded_names
from outcome
group by batch_id
