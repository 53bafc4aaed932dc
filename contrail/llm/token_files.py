"""Token ids of a corpus in bit-packed files.

A token file is a Parquet table. Each row is a block: consecutive documents in
doc_id order, about BLOCK_IDS ids, each stored in just as many bits as the
vocabulary needs, most significant bit first and without gaps.

    shard     part of the doc_id range; shards follow each other in order
    first     ids in the shard before this block
    doc_ids   the documents in the block
    ends      ids in the block up to the end of each document
    bits      width of an id
    packed    the ids

Since the width is fixed, id i of a block begins at bit i * bits: `unpack` reads
any range without the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 18
#: A Python worker remembers the encodings of up to twice so many words.
KNOWN_WORDS = 400_000
#: Ids whose bits are spread out at a time; a multiple of 8, so that each part fills its bytes.
PACKED_AT_ONCE = 1 << 16
#: Marks at the end of a word that the tokenizer splits off. An apostrophe may begin a contraction.
_END_MARKS = b'.,;:!?#$%&*|)"'

_BLOCK = pa.schema(
    [
        ("shard", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("bits", pa.int32()),
        ("packed", pa.binary()),
    ]
)
_BLOCK_DDL = "shard int, first long, doc_ids array<long>, ends array<long>, bits int, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2 ** bits, in `bits` bits each."""
    if bits == 16:
        return ids.astype(">u2").tobytes()

    def part(some: np.ndarray) -> bytes:
        wide = some.astype(">u4").view(np.uint8).reshape(-1, 4)
        return np.packbits(np.unpackbits(wide, axis=1)[:, 32 - bits :]).tobytes()

    return b"".join(part(ids[at : at + PACKED_AT_ONCE]) for at in range(0, len(ids), PACKED_AT_ONCE))


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids start to stop - 1 of a packed block."""
    if bits == 16:
        return np.frombuffer(packed, ">u2", stop - start, 2 * start).astype("<u4")
    ids = np.empty(stop - start, "<u4")
    for first in range(start, stop, PACKED_AT_ONCE):
        last = min(first + PACKED_AT_ONCE, stop)
        at, end = first * bits, last * bits
        part = np.unpackbits(np.frombuffer(packed, np.uint8)[at // 8 : -(-end // 8)])
        wide = np.zeros((last - first, 32), np.uint8)
        wide[:, 32 - bits :] = part[at % 8 : at % 8 + end - at].reshape(-1, bits)
        ids[first - start : last - start] = np.packbits(wide).view(">u4")
    return ids


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, plain_words: bool, block_ids: int = BLOCK_IDS
) -> None:
    """Encode every whole text and write the ids, end_id after each document, to a new folder `path`.

    Documents are put in doc_id order by ranges, so no task holds more than a
    range; rows that repeat a doc_id follow each other. A null text is empty.
    plain_words says that the tokenizer gives white space no tokens, ignores the case of
    A-Z outside of special tokens, which hold a <, and joins neither words over white
    space nor a letter or digit with marks after it. Words are then encoded once and
    remembered, which gives the same ids in less time.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    bits = max(1, (size - 1).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value, plain_words)
        end = np.array([end_id], "<u4").tobytes()
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids, ends, ids, n = [], [], [], 0

        def block() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(ids), "<u4"), bits)
            row = dict(zip(_BLOCK.names, (shard, first, doc_ids, ends, bits, packed)))
            return pa.RecordBatch.from_pylist([row], _BLOCK)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids += [encode(text.as_py() or b""), end]
                n += (len(ids[-2]) + len(end)) // 4
                doc_ids.append(doc_id.as_py())
                ends.append(n)
                if n >= block_ids:
                    yield block()
                    first += n
                    doc_ids, ends, ids, n = [], [], [], 0
        if doc_ids:
            yield block()

    raw = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    # The text's hash only spreads rows that repeat a doc_id over tasks.
    ordered = raw.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(blocks, _BLOCK_DDL).write.parquet(path)


@lru_cache(maxsize=1)  # a worker runs many tasks
def _encoder(definition: str, plain_words: bool):
    """A function from a text's bytes to its ids as little-endian 32-bit integers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
    tokenizer = Tokenizer.from_str(definition)

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    if not plain_words:
        return lambda raw: ids_of(raw.decode("utf-8", "replace")).tobytes()
    known: dict[bytes, bytes] = {}
    older: dict[bytes, bytes] = {}
    stop = ids_of(".")

    def learn(words: list[bytes]) -> None:
        """Encode many words as one text, with a full stop after each."""
        texts = [word.decode("utf-8", "replace") for word in words]
        lettered = [(word, text) for word, text in zip(words, texts) if text.isalpha()]
        ids = ids_of(" . ".join([text for _, text in lettered] + [""]))
        ends = np.flatnonzero(ids == stop[0]).tolist()
        if len(stop) == 1 and len(ends) == len(lettered):
            packed = ids.tobytes()
            starts = [0, *(end + 1 for end in ends)]
            known.update((word, packed[4 * a : 4 * b]) for (word, _), a, b in zip(lettered, starts, ends))
        known.update((word, ids_of(text).tobytes()) for word, text in zip(words, texts) if word not in known)

    def encode(raw: bytes) -> bytes:
        nonlocal known, older
        words = (raw if b"<" in raw else raw.lower()).split()
        found = list(map(known.get, words))
        if None in found:
            new = {word for word, ids in zip(words, found) if ids is None}
            if len(known) + len(new) > KNOWN_WORDS:
                older, known, new = known, {}, set(words)
            known.update((word, older[word]) for word in new if word in older)
            new = [word for word in new if word not in known]
            ends = {}
            for word in new:
                stem = word.rstrip(_END_MARKS)
                if stem != word and stem.decode("utf-8", "replace")[-1:].isalnum():
                    ends[word] = stem, word[len(stem) :]
            plain = {word for word in new if word not in ends}.union(*ends.values())
            plain = [word for word in plain if word not in known]
            for at in range(0, len(plain), 1000):
                learn(plain[at : at + 1000])
            known.update((word, known[stem] + known[marks]) for word, (stem, marks) in ends.items())
            found = map(known.__getitem__, words)
        return b"".join(found)

    return encode


def read_token_files(spark: SparkSession, path: str, digest) -> DataFrame:
    """(doc_id, start, n_tokens, digest) of each document, from its stored ids.

    start counts the ids of all documents before it. `digest` is a Python function
    from a document's ids, a numpy array of little-endian 32-bit integers, to an
    integer. It runs in the tasks.
    """
    blocks = spark.read.schema(_BLOCK_DDL).parquet(path)
    # One row for each shard.
    sizes = blocks.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    out = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "n_tokens", "digest")])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = 0, []
                for doc_id, end in zip(row["doc_ids"], row["ends"]):
                    ids = unpack(row["packed"], row["bits"], start, end)
                    rows.append((doc_id, row["offset"] + row["first"] + start, end - start, digest(ids)))
                    start = end
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=out)

    return blocks.join(F.broadcast(offsets), "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, digest long"
    )
