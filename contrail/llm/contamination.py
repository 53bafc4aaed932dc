"""Benchmark passages in training documents, by Wu-Manber multi-pattern search over words.

Every run of `window` words of a benchmark item is a pattern. The search looks at
a document's words a pattern length at a time: the last few words there, a
block, tell how far the search may move on because no pattern holds that block
nearer to its end. Where a pattern ends in the block, the bucket of the suffix, found
by its hash together with the words before, gives the pattern to compare word by word.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

WINDOW = 13
#: Words in a block of the shift table.
BLOCK = 3
#: Benchmark text compiled and broadcast at a time; more items take more passes. Its
#: tables take about thirty times as much memory in each Python worker.
PASS_BYTES = 8 << 20

#: A-Z to lower case; every other ASCII character that is no letter or digit to a space.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

_FOUND = "struct<n_words: long, hits: array<struct<start: long, stop: long>>, items: array<string>>"


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The documents with a column `benchmark_text`: n_words, hits, items.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters. hits are the
    word ranges [start, stop) covered by benchmark passages, merged and in order;
    items are the item_ids found, as sorted strings. An item of fewer than
    `window` words is one pattern, an item without words none, and an item without
    an id gives hits but no entry in items. A null text has no words. A column
    already named benchmark_text is replaced.
    """
    result = "benchmark_text"
    docs = docs.withColumn(result, F.lit(None).cast(_FOUND))
    for number, items in enumerate(_passes(benchmark, pass_bytes)):
        if number:  # each pass on its own
            checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()
        docs = docs.withColumn(result, _search(docs, items, window)(F.col("text").cast("binary"), F.col(result)))
    return docs


def n_hit(found: str = "benchmark_text"):
    """Number of words inside benchmark passages."""
    return F.aggregate(f"{found}.hits", F.lit(0).cast("long"), lambda n, hit: n + hit.stop - hit.start)


def is_contaminated(found: str = "benchmark_text"):
    """Whether benchmark passages cover at least a twentieth of the words."""
    return (n_hit(found) > 0) & (20 * n_hit(found) >= F.col(f"{found}.n_words"))


def _passes(benchmark: DataFrame, pass_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in lots of bounded size; one empty lot if there are none."""
    lot, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text IS NOT NULL")
    for item, text in items.toLocalIterator():
        if lot and size + len(text) > pass_bytes:
            yield lot
            lot, size = [], 0
        lot.append((item, bytes(text)))
        size += len(text)
    yield lot


def words_of(raw: bytes | None) -> list[bytes]:
    return (raw or b"").translate(_WORD_BYTES).split()


class Patterns:
    """Patterns of one length: shift table and suffix buckets.

    Both are keyed by hashes. A pattern is kept as its place in the items' words.
    """

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK, length)
        self.words: list[bytes] = []
        self.starts: list[int] = []  # of each item in words
        self.items: list[str | None] = []
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, int | list[int]] = {}

    def add(self, words: list[bytes], item: str | None) -> None:
        """Add every run of `length` words of an item."""
        first, length, block, shift = len(self.words), self.length, self.block, self.shift
        self.words += words
        self.starts.append(first)
        self.items.append(item)
        for end in range(block, len(words) + 1):
            key = hash(tuple(words[end - block : end]))
            # From word `length` on, a pattern ends at every word.
            shift[key] = min(max(0, length - end), shift.get(key, length))
            if end >= length:
                key, place = hash(tuple(words[end - length : end])), first + end - length
                known = self.buckets.setdefault(key, place)
                if isinstance(known, list):
                    known.append(place)
                elif known != place:
                    self.buckets[key] = [known, place]

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(start, items) of every occurrence, from left to right."""
        length, block, shift = self.length, self.block, self.shift
        furthest, end = length - block + 1, length
        while end <= len(words):
            move = shift.get(hash(tuple(words[end - block : end])), furthest)
            if not move:
                move, here = 1, words[end - length : end]
                places = self.buckets.get(hash(tuple(here)), [])
                places = places if isinstance(places, list) else [places]
                if same := [place for place in places if self.words[place : place + length] == here]:
                    yield end - length, {self.items[bisect_right(self.starts, place) - 1] for place in same}
            end += move


def compile_patterns(items: list[tuple[str | None, bytes]], window: int) -> list[Patterns]:
    """One table for each pattern length: shorter items would shorten every shift."""
    tables: dict[int, Patterns] = {}
    known: dict[bytes, bytes] = {}
    for item, text in items:
        words = [known.setdefault(word, word) for word in words_of(text)]
        if length := min(window, len(words)):
            tables.setdefault(length, Patterns(length)).add(words, item)
    return list(tables.values())


#: The tables that this Python worker compiled last, and their key.
_compiled: list = [None, None]


def _tables(key: str, items: Broadcast, window: int) -> list[Patterns]:
    """The compiled items. A worker runs many tasks but compiles them once."""
    if _compiled[0] != key:
        _compiled[:] = None, None  # one pass's tables in memory at a time
        _compiled[:] = key, compile_patterns(items.value, window)
    return _compiled[1]


def _search(docs: DataFrame, items: list[tuple[str | None, bytes]], window: int):
    shared, key = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex

    def merged(runs: list[tuple[int, int]]) -> list[dict[str, int]]:
        out: list[dict[str, int]] = []
        for start, stop in sorted(runs):
            if out and start <= out[-1]["stop"]:
                out[-1]["stop"] = max(stop, out[-1]["stop"])
            else:
                out.append({"start": start, "stop": stop})
        return out

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found, tables = [], _tables(key, shared, window)
        for text, known in zip(texts, earlier):
            words, known = words_of(text.as_py()), known.as_py() or {"hits": [], "items": []}
            runs, names = [(hit["start"], hit["stop"]) for hit in known["hits"]], set(known["items"])
            for table in tables:
                for start, names_here in table.search(words):
                    runs.append((start, start + table.length))
                    names |= names_here
            found.append({"n_words": len(words), "hits": merged(runs), "items": sorted(names - {None})})
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(span)), ("items", pa.list_(pa.string()))])
        return pa.array(found, kind)

    return search.asNondeterministic()  # so that Spark evaluates it once
