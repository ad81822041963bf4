with v as (select price as p from sheet_products where price is not null),
r as (select min(p) as lo, max(p) as hi, (max(p) - min(p)) / 20 as w from v),
b as (
  select case when r.hi = r.lo then 0 when v.p >= r.hi then 19
              else least(floor((v.p - r.lo) / r.w), 19)::int end as bin
  from v, r
), c as (select bin, count(*) as n from b group by bin)
select g.bin::int as bin, r.lo + g.bin * r.w as bin_start, r.lo + g.bin * r.w + r.w as bin_end,
  coalesce(c.n, 0) as n
from range(20) as g(bin) cross join r left join c on c.bin = g.bin
