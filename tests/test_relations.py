"""Join discovery, graphs, column requests, profiles and approximate answers,
checked against direct computations."""

import os
import re
from collections import deque

import duckdb
import pytest

from sheetlake.plans import relations, sheets
from tests import brute
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
SHEETS = ["sheet_customers", "sheet_products", "sheet_orders", "sheet_sales", "sheet_employees"]


def d(folder):
    return os.path.join(data_root(), folder)


def con_for(data_dir):
    con = duckdb.connect()
    for t in SHEETS:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


def candidate_columns(con):
    out = []
    for t in SHEETS:
        for name, typ, *_ in con.execute(f"describe {t}").fetchall():
            if typ in ("BIGINT", "INTEGER"):
                out.append((t, name, "integer"))
            elif typ == "VARCHAR":
                out.append((t, name, "string"))
    return out


def expected_candidates(data_dir):
    con = con_for(data_dir)
    cols = candidate_columns(con)
    values, unique = {}, {}
    for t, c, fam in cols:
        vals = [r[0] for r in con.execute(f'select "{c}" from {t} where "{c}" is not null').fetchall()]
        values[(t, c)] = set(vals)
        unique[(t, c)] = len(vals) == len(set(vals))
    strip = lambda s: re.sub(r"^[A-Za-z]_", "", s)
    out = {}
    for lt, lc, lf in cols:
        for rt, rc, rf in cols:
            if lt == rt or lf != rf or not unique[(rt, rc)]:
                continue
            left = values[(lt, lc)]
            ov = len(left & values[(rt, rc)])
            if ov > 0:
                out[(lt, lc, rt, rc)] = (len(left), ov, ov / len(left), lc == rc or strip(lc) == strip(rc))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_join_candidates_match_pairwise_check(spark, folder):
    exp = expected_candidates(d(folder))
    got = {(r.left_table, r.left_column, r.right_table, r.right_column):
           (r.distinct_left, r.overlap, r.containment, r.name_match)
           for r in relations.join_candidates(spark, d(folder)).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][:2] == exp[k][:2] and got[k][3] == exp[k][3]
        assert abs(got[k][2] - exp[k][2]) < 1e-12
    keys = {(k[0], k[1], k[2], k[3]) for k, v in exp.items() if v[3]}
    for k in [("sheet_orders", "customer_id", "sheet_customers", "customer_id"),
              ("sheet_sales", "product_id", "sheet_products", "product_id"),
              ("sheet_orders", "product_name", "sheet_products", "product_name")]:
        assert k in keys


@pytest.mark.parametrize("folder", FOLDERS)
def test_join_graph(spark, folder):
    exp = expected_candidates(d(folder))
    edges = {(k[0], k[2]) for k, v in exp.items() if v[3] and v[2] >= 0.5}
    adj = {t: set() for t in SHEETS}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for t in SHEETS:
        seen, q = {t}, deque([t])
        while q:
            for n in adj[q.popleft()]:
                if n not in seen:
                    seen.add(n)
                    q.append(n)
        comp[t] = (min(seen), len(seen))
    got = {r.table_name: (r.component, r.n_tables) for r in relations.join_graph_components(spark, d(folder)).collect()}
    assert got == comp
    paths = {}
    for s in SHEETS:
        dist, q = {s: 0}, deque([s])
        while q:
            u = q.popleft()
            for a, b in edges:
                if a == u and b not in dist:
                    dist[b] = dist[u] + 1
                    q.append(b)
        for t, h in dist.items():
            if t != s:
                paths[(s, t)] = h
    got = {(r.from_table, r.to_table): r.hops for r in relations.join_path_lengths(spark, d(folder)).collect()}
    assert got == paths


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_requests(spark, folder):
    cat = brute.catalog(d(folder))
    holders = {}
    pairs = set()
    for c in cat.values():
        for n in c["columns"]:
            holders.setdefault(n, set()).add(c["table_name"])
            pairs.add((c["table_name"], n))
    exp, summ = {}, {}
    for r in brute.rows(d(folder), "table_requests"):
        toks = [t.strip(" \t") for t in (r["column_spec"] or "").split(",")]
        toks = [t for t in toks if t != ""]
        statuses = []
        for i, t in enumerate(toks, start=1):
            if t in toks[: i - 1]:
                st, tab = "duplicate", None
            elif t in holders:
                st, tab = ("found", next(iter(holders[t]))) if len(holders[t]) == 1 else ("ambiguous", None)
            elif "." in t and (t.rsplit(".", 1)[0], t.rsplit(".", 1)[1]) in pairs:
                st, tab = "found", t.rsplit(".", 1)[0]
            else:
                st, tab = "unknown", None
            exp[(r["request_id"], i)] = (t, st, tab)
            statuses.append((st, tab))
        label = (r["table_label"] or "").strip(" ") or None
        found = [tab for st, tab in statuses if st == "found"]
        summ[r["request_id"]] = (len(toks), len(found), len(set(found)),
                                 len(toks) > 0 and all(st in ("found", "duplicate") for st, _ in statuses), label)
    got = {(r.request_id, r.position): (r.token, r.status, r.table_name)
           for r in relations.column_request_resolution(spark, d(folder)).collect()}
    assert got == exp
    got = {r.request_id: (r.n_tokens, r.n_found, r.n_tables, r.buildable, r.label)
           for r in relations.column_request_summary(spark, d(folder)).collect()}
    assert got == summ


def _num_text(v):
    if isinstance(v, float):
        return repr(v) if abs(v) < 1e7 else None
    return str(v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_sheets(spark, folder):
    con = con_for(d(folder))
    exp = {}
    for t in SHEETS:
        for pos, (name, typ, *_) in enumerate(con.execute(f"describe {t}").fetchall(), start=1):
            q = f'"{name}"'
            n, nn, nd, mn, mx = con.execute(
                f"select count(*), count({q}), count(distinct {q}), min({q}), max({q}) from {t}").fetchone()
            mean = con.execute(f"select avg({q}) from {t}").fetchone()[0] if typ != "VARCHAR" else None
            dtype = {"BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string"}[typ]
            exp[(t, name)] = (pos, dtype, n, n - nn, nd, None if mn is None else _num_text(mn),
                              None if mx is None else _num_text(mx), mean)
    got = {(r.table_name, r.column_name): (r.position, r.data_type, r.n_rows, r.n_nulls, r.n_distinct,
                                           r.min_value, r.max_value, r.mean)
           for r in sheets.profile_sheets(spark, d(folder)).collect()}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert g[:5] == e[:5], k
        for gv, ev in zip(g[5:7], e[5:7]):
            if ev is not None:
                assert gv == ev or float(gv) == float(ev), (k, gv, ev)
        if e[7] is None:
            assert g[7] is None
        else:
            assert abs(g[7] - e[7]) <= 1e-9 * max(1.0, abs(e[7])), k
    approx = {(r.table_name, r.column_name): r for r in sheets.profile_sheets_approx(spark, d(folder)).collect()}
    for k, e in exp.items():
        a = approx[k]
        assert (a.n_rows, a.n_nulls) == (e[2], e[3])
        assert abs(a.n_distinct_approx - e[4]) <= 0.05 * e[4], (k, a.n_distinct_approx, e[4])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_answers(spark, folder):
    con = con_for(d(folder))
    prices = sorted(r[0] for r in con.execute("select unit_price from sheet_orders where unit_price is not null").fetchall())
    n = len(prices)
    for r in sheets.approx_price_quantiles(spark, d(folder)).collect():
        ranks = [i + 1 for i, p in enumerate(prices) if p == r.value]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n for k in range(ranks[0], ranks[-1] + 1)), r
    counts = dict(con.execute("select product_name, count(*) from sheet_orders where product_name is not null group by 1").fetchall())
    total = sum(counts.values())
    got = {r.product_name: r.est for r in sheets.approx_top_products(spark, d(folder)).collect()}
    assert all(x in got for x, c in counts.items() if c >= 0.01 * total)
    assert all(counts[x] >= 0.005 * total and abs(e - counts[x]) <= 0.001 * total for x, e in got.items())
    exact = dict(con.execute("""select date_trunc('month', try_strptime(order_date, '%Y-%m-%d'))::date,
        count(distinct customer_id) from sheet_orders where customer_id is not null
        and regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') and try_strptime(order_date, '%Y-%m-%d') is not null
        group by 1""").fetchall())
    got = {r.month: r.n_customers_est for r in sheets.approx_customers_per_month(spark, d(folder)).collect()}
    assert got.keys() == exact.keys()
    for m, e in exact.items():
        assert abs(got[m] - e) <= 0.03 * e, (m, got[m], e)
