"""Shards of a consistent-hash ring: equal sizes, whole tables, few moves."""

from collections import Counter

import pytest

from sheetlake.llm import sharding
from tests.llm.samples import ODD, documents


def spread(spark, n, shards, **options):
    texts = ODD + [(i, f"text {i % 50}") for i in range(n)] + [(None, f"no id {i}") for i in range(n // 2)] + [(7, f"one id {i}") for i in range(n // 2)]
    docs = documents(spark, texts)
    return texts, sharding.assign_shards(docs, shards, **options).collect()


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_every_row_gets_a_slot_in_equal_shards(spark, shards):
    texts, rows = spread(spark, 900, shards)
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(texts)
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]


def test_few_rows_than_shards_and_empty_table(spark):
    rows = sharding.assign_shards(documents(spark, [(1, "a"), (2, None)]), 8).collect()
    assert len({r.shard for r in rows}) == 2 and {r.slot for r in rows} == {0}
    assert sharding.assign_shards(documents(spark, []), 8).collect() == []


def test_one_more_shard_moves_few_rows():
    rows = {cell: 3 for cell in range(sharding.CELLS)}

    def homes(shards, slack):
        out = {}
        for cell, first, last, shard, _ in sharding.place_cells(rows, shards, slack):
            out.update({(cell, i): shard for i in range(first, last + 1)})
        return out

    for slack, most in ((0, 0.4), (0.25, 0.25)):
        before, after = homes(8, slack), homes(9, slack)
        assert len(before) == len(after) == 3 * sharding.CELLS
        assert max(Counter(after.values()).values()) <= -(-len(after) * (1 + slack) // 9)
        moved = sum(before[k] != after[k] for k in before) / len(before)
        print(slack, moved)
        assert moved < most


def test_rows_go_to_the_next_shard_with_room():
    rows = {5: 10, 6: 1, 70: 4}
    placed = list(sharding.place_cells(rows, 3))
    room = {0: 5, 1: 5, 2: 5}
    routes = sharding._routes(3)
    for cell, first, last, shard, slot in placed:
        assert slot == 5 - room[shard]
        assert all(room[s] == 0 for s in routes[cell].tolist()[: routes[cell].tolist().index(shard)])
        room[shard] -= last - first + 1
    assert sum(last - first + 1 for _, first, last, _, _ in placed) == 15
