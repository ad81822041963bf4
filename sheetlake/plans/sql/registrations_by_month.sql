with t as (select trim(registration_date) as t from sheet_customers),
d as (
  select coalesce(
    case when regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') then try_strptime(t, '%Y-%m-%d')::date end,
    case when regexp_matches(t, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') then try_strptime(t, '%d/%m/%Y')::date end,
    case when regexp_matches(t, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') then try_strptime(t, '%Y/%m/%d')::date end) as d
  from t
)
select date_trunc('month', d)::date as month, count(*) as n_customers from d where d is not null group by 1
union all
select null::date as month, count(*) filter (where d is null) as n_customers from d
