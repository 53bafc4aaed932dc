"""Deal documents into shards of near-equal bytes, by sampled splitters.

Documents lie on a line, ordered by a hash of their text, so that equal texts lie
together. A sample weighted by size gives splitters that cut the line into many
ranges of about the same bytes. A text whose copies overfill a range comes up as
several equal splitters; its copies are subdivided by a hash of doc_id. The ranges
are then measured and dealt to the shards in order. Everything here is a Spark
expression.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

#: Ranges are sized to hold about so many bytes at most.
RANGE_BYTES = 1 << 30
#: Ranges for each shard, at least, so that a shard's share is met to a hundredth.
RANGES_PER_SHARD = 100
#: Expected sample rows for each range.
SAMPLES = 20
#: Bits of a text's hash that make its place; a double holds them exactly.
PLACE_BITS = 52
#: Bits of a place that lead to the splitters to compare.
PREFIX_BITS = 12


def text_size() -> Column:
    """UTF-8 bytes of the text, plus 1."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def shard_documents(docs: DataFrame, shards: int = 8, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The documents with columns `shard` (0 to shards - 1) and `slot` (0, 1, ... within the shard).

    Shards differ in bytes by about a hundredth of a shard, or by a document where
    one is larger than that. Equal texts share a shard, unless their copies are
    more than a range or lie at a shard's edge. A null text counts as empty. The
    driver holds one row for each range. Columns already named shard or slot are
    replaced.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    place = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - PLACE_BITS).alias("_place")
    salt = F.xxhash64("doc_id", F.lit(17)).alias("_salt")
    lines = docs.select(place, salt, text_size().alias("_size")).checkpoint()
    total = lines.agg(F.sum("_size")).first()[0] or 0
    splitters = _splitters(lines, total, max(shards * RANGES_PER_SHARD, total // range_bytes))

    sizes = _in_ranges(lines, splitters)
    sizes = sizes.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy("_range")
    deal, done, shard_rows = [], 0, [0] * shards
    for number, size, rows in sizes.collect():
        shard = min(shards - 1, (2 * done + size) * shards // (2 * total))  # where the range's middle lies
        deal.append((number, shard, shard_rows[shard]))
        done += size
        shard_rows[shard] += rows
    deal = F.broadcast(docs.sparkSession.createDataFrame(deal, "_dealt int, shard int, _first long"))
    order = Window.partitionBy("_range").orderBy("_place", "_salt")
    slot = F.col("_first") + F.row_number().over(order) - 1
    located = _in_ranges(docs.select("*", place, salt), splitters)
    return located.join(deal, F.col("_range") == F.col("_dealt")).select(*docs.columns, "shard", slot.alias("slot"))


def _splitters(lines: DataFrame, total: int, ranges: int) -> list[int]:
    """Places that cut the line into ranges of about equal bytes, from a sample weighted by size."""
    step = max(1, total // (ranges * SAMPLES))
    # A document is drawn size / step times on average; its own hash rounds that up or down.
    luck = F.pmod("_salt", F.lit(1 << 20)) / (1 << 20)
    drawn = lines.select("_place", F.floor(F.col("_size") / step + luck).alias("times")).where("times > 0")
    cuts = [i / ranges for i in range(1, ranges)]
    return [int(place) for place in drawn.agg(F.percentile("_place", cuts, F.col("times"))).first()[0] or []]


def _in_ranges(rows: DataFrame, splitters: list[int]) -> DataFrame:
    """`rows`, which have _place and _salt, with the number of their range, _range.

    The first bits of a place lead to the few splitters that can be next to it.
    """
    times = Counter(splitters)
    shift = PLACE_BITS - PREFIX_BITS
    near: dict[int, list[tuple[int, int, int]]] = {}
    for place in sorted(times):
        near.setdefault(place >> shift, []).append((place, bisect_left(splitters, place), times[place]))
    table = [(p, bisect_left(splitters, p << shift), near.get(p, [])) for p in range(1 << PREFIX_BITS)]
    kind = "_prefix long, _base int, _near array<struct<place: long, before: int, times: int>>"
    table = F.broadcast(rows.sparkSession.createDataFrame(table, kind))
    passed = F.filter("_near", lambda cut: cut.place <= F.col("_place"))
    cut = F.try_element_at(passed, F.lit(-1))
    # Equal splitters: the copies of one text fill several ranges.
    turn = F.when(cut.place == F.col("_place"), F.pmod("_salt", cut.times) + 1).otherwise(cut.times)
    number = F.coalesce(cut.before + turn, "_base").cast("int")
    return rows.join(table, F.shiftright("_place", shift) == F.col("_prefix")).withColumn("_range", number)
