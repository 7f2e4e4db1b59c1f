"""Shards: whole, gapless, equal in size, and all with the same mixture."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from coopsense.llm.sharding import sharded

SCHEMA = "doc_id long, text string, source string, shard string, key int, n int"


def rows():
    """One source with a third of the rows, many small ones, a null one, repeated ids and repeated rows."""
    found = [(i, f"text {i % 50}", "big" if i % 3 == 0 else f"s{i % 7}" if i % 3 == 1 else f"small {i}" if i % 30 == 2 else None, "x", i, 1) for i in range(3000)]
    return found + [(5, None, "big", "x", 0, 1)] * 40 + [(None, "", "big", "x", None, 1)] * 3


@pytest.mark.parametrize("count", [1, 7, 16])
def test_whole_equal_and_mixed(spark, count):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = sharded(docs, count).collect()
    assert Counter((r.doc_id, r.text, r.source, r.key, r.n) for r in found) == Counter(r[:3] + r[4:] for r in rows())
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(count))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    whole = Counter(r.source for r in found)
    for held in shards.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
        mixture = Counter(r.source for r in held)
        # The single-row sources move the others' cuts a little.
        assert all(abs(mixture[s] - n / count) <= 4 for s, n in whole.items())


def test_order_equals_a_plain_sort_of_fractions(spark):
    """In the order of shard and slot, the rows of each source are evenly spread, as sorted fractions are."""
    found = sorted(sharded(spark.createDataFrame(rows(), SCHEMA), 16).collect(), key=lambda r: (r.shard, r.slot))
    places = defaultdict(list)
    for place, r in enumerate(found):
        places[r.source].append(place)
    for held in places.values():
        step = len(found) / len(held)
        assert all(abs(place - k * step) <= step + 12 for k, place in enumerate(held))


def test_repeatable_and_seeded(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    plan = lambda df, seed: sorted(map(str, sharded(df, 16, seed).collect()))
    assert plan(docs, 1) == plan(docs.repartition(5, "text"), 1) != plan(docs, 2)


def test_empty_table(spark):
    assert sharded(spark.createDataFrame([], SCHEMA)).count() == 0
