with s as (
  select submission_id, octet_length(content)::bigint as n_bytes from uploaded_files where content is not null
), k as (
  select *,
    case when n_bytes < 1024 then 0 when n_bytes < 1048576 then 1 when n_bytes < 1073741824 then 2
         when n_bytes < 1099511627776 then 3 when n_bytes < 1125899906842624 then 4 else 5 end as u
  from s
), c as (
  select *, (n_bytes::hugeint * 200 + (1024::hugeint ** u)::hugeint) // ((1024::hugeint ** u)::hugeint * 2) as c,
    ['Bytes', 'KB', 'MB', 'GB', 'TB', 'PB'][u + 1] as unit
  from k
)
select submission_id, n_bytes,
  case when n_bytes = 0 then '0 Bytes'
       when c % 100 = 0 then (c // 100)::varchar || ' ' || unit
       when c % 10 = 0 then (c // 100)::varchar || '.' || ((c % 100) // 10)::varchar || ' ' || unit
       else (c // 100)::varchar || '.' || lpad((c % 100)::varchar, 2, '0') || ' ' || unit end as size_label
from c
