"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A fingerprint has 64 bits; bit i is 1 if it is set in over half of the XXH64
hashes of the text's word shingles. Documents whose fingerprints differ in few
bits link, and linked documents form groups.

Comparing every pair of fingerprints would not scale, and one tree over all of
them would not fit a task. So fingerprints are dealt into shards by the bits
they share. With the 64 bits cut into m blocks, two fingerprints that differ in
at most r bits agree on m - r whole blocks, so they meet in the shard of those
blocks. Each shard is a BK-tree: a node's children are keyed by their Hamming
distance to it, and a search follows only edges within the radius. A tree goes
only to the fingerprints of its own shard.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.session import checkpoint_dir

BITS = 64
ALL_BITS = (1 << BITS) - 1
#: Fingerprints in one shard; fuller ones are dealt out again by further bits.
SHARD_SIZE = 4096
#: Shingles hashed at a time, so that a very long text needs no more memory.
CHUNK = 50_000


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    fingerprint is a signed 64-bit integer. component_id is the smallest doc_id
    reachable over links, the document itself included. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint 0 and
    links like any other. Rows that repeat a doc_id each give a row. An empty
    table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    raw = F.col("text").cast("binary")
    prints = docs.select("doc_id", _fingerprints(shingle_words)(raw).alias("fingerprint")).checkpoint()
    # One node for each fingerprint, named by its smallest document.
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    found = connected_components(near_links(nodes, max_bits, shard_size))
    groups = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group: the one with the smallest doc_id.

    Of rows that repeat this doc_id in the group, the one with the smallest fingerprint
    and text stays. Rows without a doc_id all stay.
    """
    groups = simhash_groups(docs, shingle_words, max_bits).checkpoint()
    repeated = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id").checkpoint()
    others = groups.where("doc_id != component_id").select("doc_id")
    if repeated.isEmpty():
        return docs.join(others, "doc_id", "left_anti").select(docs.columns)
    # A repeated doc_id does not tell which of its texts is meant; the fingerprint does.
    kept = docs.join(others.union(repeated), "doc_id", "left_anti").select(docs.columns)
    row = F.struct(*docs.columns).alias("row")
    prints = _fingerprints(shingle_words)(F.col("text").cast("binary")).alias("fingerprint")
    rows = docs.join(repeated, "doc_id", "left_semi").select("doc_id", prints, row)
    first = groups.where("doc_id = component_id").select("doc_id", "fingerprint").distinct()
    rows = rows.join(first, ["doc_id", "fingerprint"], "left_semi")
    best = rows.groupBy("doc_id").agg(F.min_by("row", F.struct("fingerprint", "row.text")).alias("row"))
    return kept.union(best.select("row.*"))


def near_links(nodes: DataFrame, max_bits: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """(a, b): links that join all nodes whose fingerprints differ in at most max_bits bits.

    `nodes` holds distinct fingerprints. Within a shard, linked nodes all point
    to one of them, so the output grows with the nodes, not with the pairs.
    """
    masks = _first_masks(nodes.count(), max_bits)
    rows = nodes.withColumn("mask", F.explode(F.array([F.lit(_signed(m)) for m in masks])))
    shard = ["mask", "shared"]
    rows, ready, level = rows.withColumn("shared", F.expr("fingerprint & mask")), [], 0
    while not (full := rows.groupBy(shard).count().where(F.col("count") > shard_size).select(shard).checkpoint()).isEmpty():
        # Among the bits that an overfull shard leaves open, a near pair agrees on
        # one of max_bits + 1 groups. A shard with 12 open bits cannot be overfull.
        ready.append(rows.join(full, shard, "left_anti"))
        more = F.explode(F.array([F.lit(_signed(m)) for m in _bit_groups(level, max_bits + 1)]))
        rows = rows.join(full, shard, "left_semi").withColumn("more", more)
        rows = rows.select("node", "fingerprint", F.expr("mask | more").alias("mask")).distinct()
        rows, level = rows.withColumn("shared", F.expr("fingerprint & mask")).checkpoint(), level + 1
    for part in ready:
        rows = rows.unionByName(part)
    shards = rows.groupBy(shard).agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
    links = shards.where(F.size("members") > 1).select(F.explode(_tree_links(max_bits)("members")).alias("link"))
    return links.select("link.a", "link.b")


def _first_masks(count: int, max_bits: int) -> list[int]:
    """Masks of the block sets to agree on, so that a shard of unrelated fingerprints holds about one."""
    blocks = max_bits + 1
    while BITS * (blocks - max_bits) // blocks < count.bit_length() and blocks < 2 * max_bits + 2:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def _bit_groups(level: int, groups: int) -> list[int]:
    """All bits dealt into groups, another way at each level."""
    order = random.Random(level).sample(range(BITS), BITS)
    return [sum(1 << bit for bit in order[i::groups]) for i in range(groups)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def fingerprint(raw: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's bytes; A-Z are lower-cased first."""
    words = (raw or b"").lower().split()  # bytes: only ASCII case and ASCII white space
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, CHUNK):
        part = words[at : min(at + CHUNK, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def _fingerprints(shingle_words: int):
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints.asNondeterministic()  # so that Spark evaluates it once


def tree_links(members: list[tuple[int, int]], radius: int) -> list[tuple[int, int]]:
    """Links between the nodes of one shard: (node, a node of the same group).

    `members` are (fingerprint, node). Each is looked up in the BK-tree of those
    before it, then hung into the tree. Subtrees that lie in its group already are left
    out, so a large group of near fingerprints takes no more time than others.
    """
    prints = [p & ALL_BITS for p, _ in members]
    children: list[dict[int, int]] = [{} for _ in members]
    group = list(range(len(members)))
    alike = [True] * len(members)  # whether all nodes from here down were in one group when they came

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for new in range(1, len(members)):
        # Down to the new node's place first: the nodes on the way are likely to be near.
        path, own, place = [], new, 0
        while place is not None:
            path.append(place)
            distance = (prints[new] ^ prints[place]).bit_count()
            if distance <= radius:
                group[own] = own = top(place)
            place = children[place].get(distance)
        to_visit = [0]
        while to_visit:
            at = to_visit.pop()
            if alike[at] and (group[at] == own or group[at] != at and top(at) == own):
                continue
            away = (prints[new] ^ prints[at]).bit_count()
            if away <= radius:
                group[own] = own = top(at)
            below = children[at]
            if len(below) > 2 * radius + 1:
                to_visit += [below[d] for d in range(away - radius, away + radius + 1) if d in below]
            else:
                to_visit += [child for d, child in below.items() if abs(d - away) <= radius]
        for at in path:
            alike[at] = alike[at] and top(at) == own
        children[path[-1]][distance] = new
    return [(members[i][1], members[top(i)][1]) for i in range(len(members)) if top(i) != i]


def _tree_links(radius: int):
    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(shards: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        found = []
        for members in shards:
            pairs = zip(*(members.values.field(k).to_pylist() for k in ("fingerprint", "node")))
            found.append([{"a": a, "b": b} for a, b in tree_links(list(pairs), radius)])
        return pa.array(found, kind)

    return links
