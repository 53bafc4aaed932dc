from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.llm import hard_negatives
from contrail.llm.hard_negatives import CoverTree, mine_hard_negatives


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    """The result, row by row, in plain integers."""
    good = {}
    for vec_id, label, vector in sorted(r for r in rows if None not in r and None not in r[2] and all(map(math.isfinite, r[2]))):
        good.setdefault(vec_id, (label, [math.floor(x * 256) for x in vector]))
    out = []
    for anchor, (label, vector) in good.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, lb) for i, (lb, v) in good.items() if i != anchor)
        for up, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and -30 * up <= -100 * x[0] <= -90 * up][:10]
            out += [(anchor, positive, rank, i, -up, -down) for rank, (down, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e6])  # the larger scores need all 64 bits
@pytest.mark.parametrize("least_rows", [20, 2000])
def test_equals_brute_force(spark, monkeypatch, scale, least_rows):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", least_rows)
    rng = np.random.default_rng(5)
    # Close vectors, a third of them copies of one, so that many scores tie.
    vectors = [[0.5 * scale, 0.25 * scale, 0.125 * scale] if i % 3 == 0 else (rng.uniform(-0.2, 1, 3) * scale).tolist() for i in range(200)]
    rows = [(i, int(rng.integers(3)), v) for i, v in enumerate(vectors)]
    rows += [(10, 0, vectors[4]), (10, 0, vectors[4]), (20, 2, vectors[10][:2]), (30, 1, []), (None, 1, vectors[3])]
    rows += [(300, None, vectors[1]), (310, 1, None), (320, 1, [1.0, None, 1.0]), (330, 1, [math.inf, 1.0, 1.0]), (340, 1, [math.nan] * 3)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<double>, rank string")
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10) != []
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("leaf_rows", [1, 7])
def test_tree_opens_only_nodes_that_can_hold_a_result(monkeypatch, leaf_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    rng = np.random.default_rng(1)
    # Clusters far apart, with copies.
    vectors = (rng.integers(-50, 50, (40, 1, 4)) * 20 + rng.integers(-3, 4, (40, 30, 4))).reshape(-1, 4)
    rows = {"vec_id": range(1200), "label": rng.integers(0, 2, 1200), "vector": list(vectors)}
    tree = CoverTree(pa.table({k: pa.array(v, pa.list_(pa.int64()) if k == "vector" else pa.int64()) for k, v in rows.items()}))
    scored = []  # counts the rows whose labels are read
    tree.labels = type("Counted", (np.ndarray,), {"__getitem__": lambda a, i: scored.append(np.size(i)) or np.asarray(a)[i]})(
        1200, np.int64, rows["label"].tobytes()
    )
    window = [[(7, 200_000, 900_000), (8, -(2**63), 2**63 - 1)]]
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("key", "low", "high")]))
    for anchor in range(0, 1200, 100):
        asked = {"vec_id": [anchor], "label": [int(rows["label"][anchor])], "vector": [vectors[anchor].tolist()]}
        columns = [pa.array(v, pa.list_(pa.int64()) if k == "vector" else pa.int64()) for k, v in asked.items()]
        windows = pa.array([[dict(zip(("key", "low", "high"), w)) for w in window[0]]], kind)
        found = tree.search(pa.RecordBatch.from_arrays([*columns, windows], [*asked, "windows"]), 6, False)
        score, expected = vectors @ vectors[anchor], []
        for key, low, high in window[0]:
            fits = [i for i in range(1200) if low <= score[i] <= high and rows["label"][i] != asked["label"][0]]
            expected += [(anchor, key, i, score[i]) for i in sorted(fits, key=lambda i: (-score[i], i))[:6]]
        assert sorted(zip(*(c.to_pylist() for c in found.columns))) == sorted(expected)
    assert sum(scored) < 12 * 1200 / 2
