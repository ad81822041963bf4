with k as (
  select *, lower(regexp_extract(filename, '([^.]*)$', 1)) as tail from uploaded_files
)
select case when tail in ('xlsx', 'xls', 'csv') then tail else 'other' end as kind,
  count(*) as files, coalesce(sum(octet_length(content)), 0)::bigint as bytes,
  count(*) filter (where content is null) as missing
from k group by 1
