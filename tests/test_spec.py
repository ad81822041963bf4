"""The spec runner: every part of a spec, and the errors for bad specs."""

import pytest

from sheetlake.operators import spec


@pytest.fixture
def tables(spark):
    orders = spark.createDataFrame(
        [(1, 10, 2, 5.0), (2, 10, None, 1.5), (3, 11, 4, None), (4, None, 1, 2.0), (5, 12, 7, 9.0)],
        "order_id long, customer_id long, quantity long, unit_price double")
    people = spark.createDataFrame([(10, "N"), (11, "S"), (13, "E")], "id long, region string")
    return {"orders": orders, "people": people}


def test_full_spec(tables):
    s = {
        "from": "orders",
        "join": [{"table": "people", "on": [["customer_id", "id"]], "how": "left"}],
        "where": [["order_id", "not_in", [5]]],
        "group": ["region"],
        "agg": [{"fn": "count", "col": "*", "as": "n"},
                {"fn": "sum", "col": ["quantity", "*", "unit_price"], "as": "value"},
                {"fn": "count_distinct", "col": "customer_id", "as": "customers"}],
        "having": [["n", ">=", 1]],
        "order": [["n", "desc"], ["region", "asc"]],
        "limit": 2,
        "rank": "rank",
        "select": ["rank", "region", "n", "value", "customers"],
    }
    got = [tuple(r) for r in spec.run_spec(tables, s).collect()]
    assert got == [(1, "N", 2, 10.0, 1), (2, None, 1, 2.0, 0)]


def test_null_fails_comparisons(tables):
    s = {"from": "orders", "where": [["quantity", ">=", 2], ["unit_price", "<", 6]], "select": ["order_id"]}
    assert [r.order_id for r in spec.run_spec(tables, s).collect()] == [1]


@pytest.mark.parametrize("bad", [
    {"from": "nope"},
    {"from": "orders", "where": [["nope", "=", 1]]},
    {"from": "orders", "where": [["order_id", "~", 1]]},
    {"from": "orders", "group": ["customer_id"], "agg": [{"fn": "median", "col": "quantity", "as": "m"}]},
    {"from": "orders", "join": [{"table": "people", "on": [["customer_id", "id"]], "how": "cross"}]},
    {"from": "orders", "rank": "r"},
])
def test_bad_specs_are_refused(tables, bad):
    with pytest.raises(spec.SpecError):
        spec.run_spec(tables, bad)
