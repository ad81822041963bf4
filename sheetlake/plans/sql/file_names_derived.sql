with n as (
  select distinct filename, regexp_extract(filename, '([^/]*)$', 1) as stored_name from uploaded_files
), e as (
  select *, case when regexp_matches(stored_name, '(?s)^.+\.[^.]+$')
                 then lower(regexp_extract(stored_name, '(?s)^.+(\.[^.]+)$', 1)) end as extension
  from n
)
select filename, stored_name, extension,
  coalesce(extension in ('.csv', '.xlsx', '.xls'), false) as accepted,
  replace(replace(lower(regexp_replace(stored_name, '(?s)^(.+)\.[^.]+$', '\1')), ' ', '_'), '-', '_') as table_name
from e
