with a as (
  select regexp_extract(filename, '([^/]*)$', 1) as stored_name from uploaded_files
  where coalesce((case when regexp_matches(regexp_extract(filename, '([^/]*)$', 1), '(?s)^.+\.[^.]+$')
     then lower(regexp_extract(regexp_extract(filename, '([^/]*)$', 1), '(?s)^.+(\.[^.]+)$', 1)) end) in ('.csv', '.xlsx', '.xls'), false)
), t as (
  select distinct stored_name,
    replace(replace(lower(regexp_replace(stored_name, '(?s)^(.+)\.[^.]+$', '\1')), ' ', '_'), '-', '_') as table_name
  from a
)
select table_name, count(*) as n_names, list_sort(list(stored_name)) as names
from t group by table_name having count(*) >= 2
