"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Scores are inner products of integer vectors, so they are exact. The rows are dealt into
blocks of bounded size, and every anchor goes to every block. There a cover tree holds
the rows. Each vector gets one more component, which brings all of them to the same
length; then the closer a row is to an anchor, the higher it scores, and a node's
covering radius bounds the scores of all rows below it. The search opens the most
promising node first, for all anchors that it may still serve, leaves out nodes whose
scores lie outside of an anchor's window or below what it has, and scores the rows of
the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Rows in a block at most (on average), and in a block of a table too small to keep the cluster busy.
BLOCK_ROWS, LEAST_ROWS = 100_000, 2000
#: Children of a tree node, and rows below which a node is not divided.
CHILDREN, LEAF_ROWS = 16, 256
#: Anchors that descend a tree together.
ANCHORS = 1000

_FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "key", "vec_id", "score")])


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` has vec_id, label (integers) and vector (numbers); `anchors` tells from
    vec_id which rows are anchors. A row's score is its inner product with the anchor,
    after scaling; higher scores come first, ties by smaller vec_id. An anchor's
    positives are its first rows of the same label. For each of them come the first rows
    of other labels that score between the percentages `window` of the positive's score.
    Rows with a null vec_id, label or vector, or a null or non-finite component, take no
    part. Of rows that repeat a vec_id, the one with the smallest label and vector counts.
    Vectors of different lengths are compared as far as both go. Scores must fit 64 bits.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.where(finite).dropna(subset=["vec_id", "label"])
    rows = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector")
    ).checkpoint()
    asked = rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    asked = asked.select("vec_id", "row.*").checkpoint()

    every = F.struct(F.lit(0).alias("key"), F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high"))
    near = best_rows(rows, asked.withColumn("windows", F.array(every)), positives, same_label=True)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # A positive with a negative score has an empty window.
    low, high = F.expr(f"({window[0]} * positive_score + 99) div 100"), F.expr(f"{window[1]} * positive_score div 100")
    limits = F.struct(F.col("positive_id").alias("key"), low.alias("low"), high.alias("high"))
    windows = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
    windows = windows.agg(F.collect_list(limits).alias("windows"))
    found = best_rows(rows, asked.join(windows, "vec_id"), negatives, same_label=False)
    return found.withColumnRenamed("key", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def best_rows(rows: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, key, vec_id, score, rank): the first k rows for each window of each anchor.

    `rows` has vec_id, label and vector; `asked` also has windows, an array of (key, low, high).
    """
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-count // BLOCK_ROWS), min(cores, -(-count // LEAST_ROWS)))
    none = F.lit(None).cast("array<struct<key: long, low: long, high: long>>")
    held = rows.withColumn("windows", none).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    sent = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    columns = ["block", F.col("windows").isNotNull().alias("asks"), "vec_id", "label", "vector", "windows"]
    both = held.select(columns).union(sent.select(columns)).repartitionById(blocks, F.col("block"))
    both = both.sortWithinPartitions("block", "asks", "vec_id", "label", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, tree = [], None
        for batch in batches:
            asks, block = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("asks", "block"))
            edges = np.flatnonzero((asks[1:] != asks[:-1]) | (block[1:] != block[:-1])) + 1
            for start, stop in zip([0, *edges], [*edges, len(asks)]):
                if start == stop:
                    continue
                if not asks[start]:
                    parts, tree = [] if tree else parts, None
                    parts.append(batch.slice(start, stop - start))
                elif parts:
                    tree = tree or CoverTree(pa.Table.from_batches(parts))
                    for at in range(start, stop, ANCHORS):
                        yield tree.search(batch.slice(at, min(ANCHORS, stop - at)), k, same_label)

    found = both.mapInArrow(search, "anchor_id long, key long, vec_id long, score long")
    # k rows at most from each block.
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """The lists as rows, the shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class CoverTree:
    """A block's rows, in nodes of a centre, a covering radius and children or rows.

    A node's children have centres that lie farther apart than the radius within which
    each row has one; the first is the node's own centre.
    """

    def __init__(self, rows: pa.Table):
        ids, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        self.ids, self.labels = ids, rows["label"].to_numpy()[first]
        self.vectors = as_matrix(rows["vector"].combine_chunks())[first]
        points = self.vectors.astype(float)
        squares = (points**2).sum(1)
        self.square = squares.max()
        self.points = np.column_stack([points, np.sqrt(self.square - squares)])
        # Below this, floating-point scores are exact.
        self.exact = self.square < 2**52
        self.root = self._node(0, np.arange(len(ids)), self._distances(0, np.arange(len(ids))))

    def _distances(self, centre: int, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[centre]) ** 2).sum(1))

    def _node(self, centre: int, rows: np.ndarray, distances: np.ndarray) -> tuple:
        radius = distances.max()
        if len(rows) <= LEAF_ROWS:
            return centre, radius, [], rows
        if not radius:  # equal vectors
            parts = (rows[at : at + LEAF_ROWS] for at in range(0, len(rows), LEAF_ROWS))
            return centre, radius, [(centre, radius, [], part) for part in parts], None
        centres, nearest = [centre], np.zeros(len(rows), int)
        while len(centres) < CHILDREN and distances.max():
            centres.append(rows[distances.argmax()])
            further = self._distances(centres[-1], rows)
            nearest[further < distances] = len(centres) - 1
            distances = np.minimum(distances, further)
        own = [nearest == i for i in range(len(centres))]
        return centre, radius, [self._node(c, rows[o], distances[o]) for c, o in zip(centres, own)], None

    def search(self, asked: pa.RecordBatch, k: int, same_label: bool) -> pa.RecordBatch:
        """The first k rows of this tree for each window of each anchor, as (anchor_id, key, vec_id, score)."""
        anchor_ids, labels = (asked.column(name).to_numpy() for name in ("vec_id", "label"))
        vectors = as_matrix(asked.column("vector"))[:, : self.vectors.shape[1]]
        windows = asked.column("windows")
        of = np.repeat(np.arange(len(anchor_ids)), windows.value_lengths().to_numpy())
        key, low, high = (windows.flatten().field(i).to_numpy() for i in range(3))
        squares = (vectors.astype(float) ** 2).sum(1)
        exact = self.exact and squares.max(initial=0) < 2**52
        kind = float if exact else np.int64
        vectors, points = vectors.astype(kind), self.vectors[:, : vectors.shape[1]].astype(kind, copy=False)
        least, high = low.astype(kind), high.astype(kind)
        found = [np.empty(0, int), np.empty(0, int), np.empty(0, kind)]  # window, row, score

        def bounds(node: tuple, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The least and the highest score that a row of the node can have in each window."""
            some, back = np.unique(of[which], return_inverse=True)
            both = squares[some] + self.square
            centre = self.points[node[0], : vectors.shape[1]]
            distance = np.sqrt(np.maximum(both - 2 * (vectors[some] @ centre), 0))
            slack = 1e-6 * both + 1e-6  # for rounding
            near, far = np.maximum(distance - node[1], 0), distance + node[1]
            return ((both - far**2) / 2 - slack)[back], ((both - near**2) / 2 + slack)[back]

        def best(found: list[np.ndarray]) -> list[np.ndarray]:
            """The first k of each window; `least` rises to the last of them."""
            window, row, score = found
            order = np.lexsort((self.ids[row], -score, window))
            window = window[order]
            starts = np.flatnonzero(np.diff(window, prepend=-1))
            rank = np.arange(len(window)) - np.repeat(starts, np.diff(starts, append=len(window)))
            last = order[rank == k - 1]
            least[found[0][last]] = np.maximum(least[found[0][last]], score[last])
            return [column[order[rank < k]] for column in found]

        heap = [(0.0, 0, self.root, np.arange(len(of)), np.full(len(of), np.inf))] if len(of) else []
        pushed = 0
        while heap:
            _, _, (_, _, children, rows), which, most = heappop(heap)
            which = which[most >= least[which]]
            if not len(which):
                continue
            for child in children:
                lowest, highest = bounds(child, which)
                open_ = (highest >= least[which]) & (lowest <= high[which])
                if open_.any():
                    pushed += 1
                    heappush(heap, (-highest[open_].max(), pushed, child, which[open_], highest[open_]))
            if rows is not None:
                some, back = np.unique(of[which], return_inverse=True)
                score = (vectors[some] @ points[rows].T)[back]
                fits = (score >= least[which, None]) & (score <= high[which, None])
                fits &= (labels[of[which], None] == self.labels[rows]) == same_label
                fits &= anchor_ids[of[which], None] != self.ids[rows]
                window, row = np.nonzero(fits)
                found = [np.concatenate(pair) for pair in zip(found, (which[window], rows[row], score[window, row]))]
                if len(found[0]) > 2 * k * len(of):
                    found = best(found)
        window, row, score = best(found)
        columns = anchor_ids[of[window]], key[window], self.ids[row], score.astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], schema=_FOUND)
