select submission_id,
  coalesce(mime_type in ('application/vnd.openxmlformats-officedocument.spreadsheetml.sheet',
                         'application/vnd.ms-excel', 'text/csv', 'application/csv'), false)
    or ends_with(lower(filename), '.xlsx') or ends_with(lower(filename), '.xls')
    or ends_with(lower(filename), '.csv') as client_ok,
  coalesce((case when regexp_matches(regexp_extract(filename, '([^/]*)$', 1), '(?s)^.+\.[^.]+$')
     then lower(regexp_extract(regexp_extract(filename, '([^/]*)$', 1), '(?s)^.+(\.[^.]+)$', 1)) end) in ('.csv', '.xlsx', '.xls'), false) as server_ok,
  client_ok <> server_ok as disagree
from uploaded_files
