select batch_id, filename, count(*) as copies,
  (count(content) = count(*) and count(distinct content) = 1) or count(content) = 0 as same_bytes,
  min(batch_pos)::int as first_pos
from uploaded_files group by batch_id, filename having count(*) > 1
