from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.llm.sharding import shard_documents


def check(docs, shards: int, tolerance: float, **settings) -> list:
    rows = shard_documents(docs, shards, **settings).withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1).collect()
    assert len(rows) == docs.count()
    slots, sizes = defaultdict(list), defaultdict(int)
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    fair = sum(sizes.values()) / shards
    assert all(abs(sizes[i] - fair) <= tolerance * fair + max(r["size"] for r in rows) for i in range(shards))
    return rows


def test_sizes_are_near_equal_and_copies_stay_together(documents):
    texts = [f"text {i} " * (i % 50 + 1) for i in range(1500)] + ["a small copy"] * 4
    rows = check(documents(texts), 8, 0.02)
    assert len({row.shard for row in rows if row.text == "a small copy"}) == 1


def test_copies_that_fill_several_ranges_are_split(documents):
    texts = ["the same text everywhere"] * 2000 + [f"another text {i}" for i in range(2000)]
    check(documents(texts), 8, 0.02)


@pytest.mark.parametrize("shards", [1, 3])
def test_odd_rows(documents, shards):
    docs = documents()
    check(docs.union(docs), shards, 0.1)
    assert shard_documents(docs.limit(0), shards).count() == 0
    assert shard_documents(docs, shards).columns == ["doc_id", "text", "source", "component", "shard", "slot"]
