"""Custom tables composed from uploaded files, single and across files.

The uploaded files, folder log and requests here are made up for the test.
"""

import datetime as dt
import os
import tempfile

CUSTOMERS = b"customer_id,name,region\n1,Ann,North\n2,Bo,South\n3,Cy,\n"
ORDERS = b"order_id,customer_id,qty\n10,1,5\n11,2,1\n12,9,7\n13,,2\n14,1,3\n"
OTHER = b"x,y\n1,2\n"


REGIONS = b"region,manager\nNorth,Mo\nSouth,Su\n"


def made_up_tables(spark, folder, more_files=(), more_requests=()):
    t0 = dt.datetime(2024, 5, 1, 12, 0, 0)
    files = [(1, "customers.csv", CUSTOMERS), (2, "orders.csv", ORDERS), (3, "other.csv", OTHER), *more_files]
    up = [(sid, 100, i, t0, name, "text/csv", len(b), b) for i, (sid, name, b) in enumerate(files)]
    spark.createDataFrame(up, "submission_id long, batch_id long, batch_pos int, submitted_at timestamp_ntz, "
                              "filename string, mime_type string, size_bytes long, content binary") \
        .coalesce(1).write.parquet(f"{folder}/uploaded_files.parquet")
    ev = [(sid, name, "put", t0, sid, sid, len(b), t0) for sid, name, b in files]
    spark.createDataFrame(ev, "event_id long, filename string, op string, event_ts timestamp_ntz, seq long, "
                              "submission_id long, size_bytes long, received_at timestamp_ntz") \
        .coalesce(1).write.parquet(f"{folder}/folder_events.parquet")
    reqs = [(1, 1, t0, None, "order_id, qty, name, region"),
            (2, 1, t0, "c", " name , region,,"),
            (3, 1, t0, None, "order_id, x"),
            (4, 1, t0, None, "order_id, nope"),
            *((i, 1, t0, None, spec) for i, spec in more_requests)]
    spark.createDataFrame(reqs, "request_id long, session_id long, requested_at timestamp_ntz, "
                                "table_label string, column_spec string") \
        .coalesce(1).write.parquet(f"{folder}/table_requests.parquet")


def test_compose_from_named_frames(spark):
    from sheetlake.operators import compose
    import pytest
    orders = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "order_id long, customer_id long")
    people = spark.createDataFrame([(10, "Ann"), (11, "Bo")], "customer_id long, name string")
    tables = {"orders": orders, "people": people}
    edges = [("orders", "people", "customer_id", "customer_id")]
    got = compose.custom_table(tables, " order_id, people.name ,,", edges).collect()
    assert sorted((r.order_id, r["people.name"]) for r in got) == [(1, "Ann"), (2, "Bo"), (3, None)]
    got = compose.custom_table(tables, "order_id,name", edges).orderBy("order_id").collect()
    assert [tuple(r) for r in got] == [(1, "Ann"), (2, "Bo"), (3, None)]
    assert compose.custom_table(tables, "name").count() == 2
    with pytest.raises(compose.ColumnRequestError):
        compose.custom_table(tables, "order_id, nope")
    with pytest.raises(compose.ColumnRequestError):
        compose.custom_table(tables, "order_id, order_id")
    with pytest.raises(compose.ColumnRequestError):
        compose.custom_table(tables, "order_id, name")
