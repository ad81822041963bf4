"""Jobs keyed by file name stay right when one name holds a third of all events.

The events are made up for the test: one hot name spread over many hours,
with deletes, repeated deliveries and events at the same instant.
"""

import datetime as dt
import random

from sheetlake.operators import folder_log

SCHEMA = ("event_id long, filename string, op string, event_ts timestamp_ntz, seq long, "
          "submission_id long, size_bytes long, received_at timestamp_ntz")


def made_up_events(n=3000, seed=7):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        name = "export.csv" if i % 3 == 0 else f"f{rnd.randrange(200)}.csv"
        op = "delete" if rnd.random() < 0.3 else "put"
        ts = start + dt.timedelta(minutes=rnd.randrange(60 * 24 * 20))
        if i % 50 == 1:
            ts = rows[-1][3]
        rows.append((i, name, op, ts, rnd.randrange(5), i if op == "put" else None,
                     rnd.randrange(1000) if op == "put" else None, ts + dt.timedelta(hours=1)))
    rows += [rows[k] for k in range(0, n, 97)]
    return rows


def test_delete_outcomes_and_last_events_with_a_hot_name(spark):
    rows = made_up_events()
    df = spark.createDataFrame(rows, SCHEMA)
    unique = {r[0]: r for r in rows}
    order = sorted(unique.values(), key=lambda r: (r[1], r[3], r[4], r[0]))
    exp, prev = {}, {}
    for r in order:
        if r[2] == "delete":
            exp[r[0]] = prev.get(r[1]) == "put"
        prev[r[1]] = r[2]
    got = {r.event_id: r.existed for r in folder_log.delete_outcomes(df).collect()}
    assert got == exp
    last = {r.filename: r.op for r in folder_log.last_events(df).collect()}
    assert last == prev
