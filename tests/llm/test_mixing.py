from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.llm import mixing
from contrail.llm.mixing import mix_documents, route_words, source_targets


def test_targets_stop_at_the_bound_and_share_the_rest():
    sizes = {"a": 10, "b": 100, None: 100}
    targets = source_targets(sizes, {"a": 3, "b": 1, None: 2}, total=300, most=2)
    assert targets == {"a": 20, "b": pytest.approx(280 / 3), None: pytest.approx(560 / 3)}
    assert source_targets({"a": 1, "b": 0}, {"a": 1, "b": 1}, total=50, most=2) == {"a": 2, "b": 0}


def test_shared_documents_go_where_they_save_repeats():
    patterns = {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert route_words(patterns, {"a": 20, "b": 10}, copies=2) == {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert sum(route_words(patterns, {"a": 1000, "b": 0}, copies=2).values()) == 40


def test_sources_get_their_targets(spark):
    rows = [(i, [f"s{i % 4}"] if i % 7 else ["s0", "s1"], 1 + i * i % 997) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long").withColumn("copies", F.lit("x"))
    targets = {"s0": 700_000, "s1": 1_500_000, "s2": 123_456}
    mixed = mix_documents(docs, targets)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert all(0 <= r.copies <= 2 for r in rows)
    assert sum(r.copies for r in rows if r.sources == ["s3"]) == 0
    assert abs(sum(r.copies * r["size"] for r in rows if r.sources == ["s2"]) - 123_456) < 20
    assert abs(sum(r.copies * r["size"] for r in rows) - sum(targets.values())) < 60
    again = {r.doc_id: r.copies for r in mix_documents(docs.repartition(5), targets).collect()}
    assert again == {r.doc_id: r.copies for r in rows}


def test_odd_rows(documents):
    docs = documents().withColumn("sources", F.array("source")).withColumn("size", F.length("text"))
    docs = docs.union(docs)
    rows = mix_documents(docs, lambda sizes: {name: 1.5 * size for name, size in sizes.items()}).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    assert mix_documents(docs.limit(0), {"s0": 5}).count() == 0


def test_shares_end_within_parts_of_parts(spark, monkeypatch):
    """Small parts, so that the end of a share is sought over several levels; one doc_id repeats very often."""
    monkeypatch.setattr(mixing, "PARTS", 8)
    monkeypatch.setattr(mixing, "LAST_DOCUMENTS", 20)
    rows = [(i, ["a"] if i % 3 else ["b"], 1 + i % 50) for i in range(6000)] + [(7, ["a"], 1)] * 500
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    targets = {"a": 43_210, "b": 60_001}
    mixed = mix_documents(docs, targets).collect()
    assert len(mixed) == len(rows)
    for name, target in targets.items():
        assert abs(sum(r.copies * r["size"] for r in mixed if r.sources == [name]) - target) < 10
    assert len({r.copies for r in mixed if r.doc_id == 7}) == 1
