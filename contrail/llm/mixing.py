"""Mix overlapping sources to target sizes, by min-cost flow.

A document may belong to several sources. Documents with the same memberships
are alike to the mix, so they are summed up, and words are routed from these
patterns to the sources' targets. Taking a document again costs more than taking
it first, and more each time, so that repeats are spread over all that can serve
a target. Seeded documents then make up each pattern's share.
"""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

#: A pattern's documents are ordered by a seeded hash of so many bits, and cut into so many parts at a time.
HASH_BITS, PARTS = 52, 1024
#: About how many documents the part has in which the last words of a share are sought.
LAST_DOCUMENTS = 2000


def source_targets(
    sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float
) -> dict[str | None, float]:
    """Share `total` by weight; no source gets over `most` times its size.

    What a source can't take is shared again among the others, until none is above.
    """
    targets: dict[str | None, float] = {}
    left = {s for s in sizes if weights[s] > 0}
    while left:
        weight = sum(weights[s] for s in left)
        full = {s for s in left if total * weights[s] / weight > most * sizes[s]}
        if not full:
            return {s: 0.0 for s in sizes} | targets | {s: total * weights[s] / weight for s in left}
        targets |= {s: most * sizes[s] for s in full}
        total -= sum(targets[s] for s in full)
        left -= full
    return {s: 0.0 for s in sizes} | targets


def route_words(patterns: dict[tuple, int], targets: dict[str | None, float], copies: int) -> dict[tuple, int]:
    """Words to take of each pattern, repeats included: a min-cost flow.

    Each pattern offers its words `copies` times, at costs 1, 3, 5 and so on.
    """
    edges: list[list[int]] = []  # to, room, cost; edge e ^ 1 leads back
    out: dict[int, list[int]] = {}
    names = [*patterns, *targets]
    start, end = len(names), len(names) + 1

    def edge(a: int, b: int, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(edges))
            edges.append([y, r, c])

    at = {source: len(patterns) + i for i, source in enumerate(targets)}
    for i, (members, words) in enumerate(patterns.items()):
        for copy in range(copies):
            edge(start, i, words, 2 * copy + 1)
        for source in members:
            if source in at:
                edge(i, at[source], copies * words, 0)
    for source, target in targets.items():
        edge(at[source], end, round(target), 0)
    while True:
        cost, by, queue = {start: 0}, {}, deque([start])
        while queue:
            here = queue.popleft()
            for e in out.get(here, []):
                to, room, more = edges[e]
                if room and cost[here] + more < cost.get(to, math.inf):
                    cost[to], by[to] = cost[here] + more, e
                    queue.append(to)
        if end not in by:
            break
        path, node = [], end
        while node != start:
            path.append(by[node])
            node = edges[by[node] ^ 1][0]
        room = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= room
            edges[e ^ 1][1] += room
    taken = {members: 0 for members in patterns}
    for e in out.get(start, []):
        taken[names[edges[e][0]]] += edges[e ^ 1][1]
    return taken


def mix_documents(docs: DataFrame, targets, copies: int = 2, seed: int = 42) -> DataFrame:
    """The documents with a column `copies`: how many times the mix takes each.

    docs has doc_id, `sources` (array of the names of its sources; null is a name)
    and `size` (words, null: none). `targets` maps each source to the words it
    should get; a function is called with the sources' sizes and returns that map.
    No document is taken over `copies` times. What a source gets differs from its
    target by less than a document. Documents are drawn by the hash of doc_id and
    seed, so reruns agree and rows that repeat a doc_id are taken together.
    Sources that the targets lack get nothing. Of each pattern of memberships, the driver
    holds one row and the tasks a few thousand doc_ids, however many documents there are.
    A column already named copies is replaced.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - HASH_BITS)
    members = F.array_sort(F.array_distinct("sources"))
    sizes = docs.select("doc_id", members.alias("members"), F.coalesce("size", F.lit(0)).alias("size"))
    # Rows that repeat a doc_id are taken together.
    sizes = sizes.groupBy("members", "doc_id").agg(F.sum("size").alias("size")).withColumn("order", order).checkpoint()
    sums = sizes.groupBy("members").agg(F.count(F.lit(1)), F.sum("size")).collect()
    sums = {tuple(names or ()): (n, words) for names, n, words in sorted(sums, key=repr)}
    patterns = {names: words for names, (_, words) in sums.items()}
    if callable(targets):
        by_source: dict[str | None, int] = {}
        for names, words in patterns.items():
            for name in names:
                by_source[name] = by_source.get(name, 0) + words
        targets = targets(by_source)
    taken = route_words(patterns, targets, copies)

    # Where each share ends: the documents before `low` are in, those from `high` on are not.
    cuts = []
    for number, (names, words) in enumerate(patterns.items()):
        whole, rest = divmod(taken[names], words) if words else (0, 0)
        cuts.append((number, list(names), whole, 0, 1 << HASH_BITS if rest else 0, rest, sums[names][0]))
    kind = "_pattern int, _members array<string>, _whole long, _low long, _high long, _rest long, _n long"

    def in_last_part() -> DataFrame:
        plan = F.broadcast(spark.createDataFrame(cuts, kind))
        last = sizes.join(plan, F.coalesce("members", F.array()).eqNullSafe(F.col("_members")))
        return last.where((F.col("order") >= F.col("_low")) & (F.col("order") < F.col("_high")))

    while any(high > low and n >= 2 * LAST_DOCUMENTS for *_, low, high, _, n in cuts):
        ends = {row["_pattern"]: tuple(row)[1:] for row in _part_of_end(in_last_part()).collect()}
        cuts = [(*cut[:3], *ends[cut[0]]) if cut[0] in ends else cut for cut in cuts]
    chosen = in_last_part().groupBy("_pattern").applyInPandas(_fill, "_last_of int, _chosen long").checkpoint()

    plan = F.broadcast(spark.createDataFrame(cuts, kind))
    drawn = docs.withColumn("_order", order).withColumn("_of", members).drop("copies")
    drawn = drawn.join(plan, F.coalesce("_of", F.array()).eqNullSafe(F.col("_members")), "left")
    same = (F.col("_pattern") == F.col("_last_of")) & F.col("doc_id").eqNullSafe(F.col("_chosen"))
    drawn = drawn.join(F.broadcast(chosen), same, "left")
    again = (F.col("_order") < F.col("_low")) | F.col("_last_of").isNotNull()
    return drawn.select(
        *[c for c in docs.columns if c != "copies"],
        (F.coalesce("_whole", F.lit(0)) + F.coalesce(again, F.lit(False)).cast("long")).alias("copies"),
    )


def _part_of_end(last: DataFrame) -> DataFrame:
    """(_pattern, _low, _high, _rest, _n) of the part of each pattern's documents in which its share ends."""
    width, parts = F.col("_high") - F.col("_low"), F.expr(f"greatest(1, least({PARTS}, _n div {LAST_DOCUMENTS}))")
    last = last.withColumns({"_width": width, "_parts": parts})
    last = last.withColumn("_part", F.expr("(order - _low) * _parts div _width"))
    sums = last.groupBy("_pattern", "_low", "_width", "_parts", "_rest", "_part")
    sums = sums.agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("_pattern").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    ends = sums.where("before < _rest AND _rest <= before + words")
    return ends.selectExpr(
        "_pattern",
        "_low + (_part * _width + _parts - 1) div _parts AS _low",
        "_low + ((_part + 1) * _width + _parts - 1) div _parts AS _high",
        "_rest - before AS _rest",
        "n AS _n",
    )


def _fill(last: pd.DataFrame) -> pd.DataFrame:
    """Of the documents where a share ends, those that fit, in seeded order.

    If words are left over then, the two documents that fill most of them change places.
    """
    last = last.sort_values(["order", "doc_id"])
    sizes, left = last["size"].to_numpy(), last["_rest"].iloc[0]
    taken = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes):
        if size <= left:
            left -= size
            taken[i] = True
    inside, outside = np.flatnonzero(taken), np.flatnonzero(~taken)
    inside = inside[np.argsort(sizes[inside], kind="stable")]
    # For each document outside, the smallest inside that makes enough room.
    at = np.searchsorted(sizes[inside], sizes[outside] - left)
    outside, at = outside[at < len(inside)], at[at < len(inside)]
    gain = sizes[outside] - sizes[inside[at]]
    if gain.max(initial=0) > 0:
        best = gain.argmax()
        taken[[outside[best], inside[at[best]]]] = True, False
    return pd.DataFrame({"_last_of": last["_pattern"].iloc[0], "_chosen": last["doc_id"][taken]})
