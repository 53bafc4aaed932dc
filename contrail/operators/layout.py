"""Physical layout: hash partitioning by a key, and keeping a table for reuse."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_by_key(
    flights: DataFrame, keys: Sequence[str] = ("AIRLINE",), n: int = 8
) -> DataFrame:
    """Hash-partition the rows into `n` partitions so each key value lies in one partition.

    Keeps every row. All rows of one key go to one task by design, so a key
    that holds a large share of the rows makes that task as large; use it for
    a co-located layout of moderate tables, not to speed up an aggregate
    (aggregates already combine rows within each task before shuffling).
    Only the columns that later steps read are shuffled: Spark prunes the
    others below the exchange.
    """
    return flights.repartition(n, *keys)


def partition_report(
    flights: DataFrame, keys: Sequence[str] = ("AIRLINE",), n: int = 8
) -> DataFrame:
    """Check a key partitioning: per key, its row count and how many partitions hold it.

    Columns: the keys, flight_count and n_partitions (1 for every key when the
    layout is right).
    """
    laid_out = partition_by_key(flights.select(*keys), keys, n).withColumn(
        "_part", F.spark_partition_id()
    )
    return laid_out.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.countDistinct("_part").cast("long").alias("n_partitions"),
    )


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Keep `df` for reuse by the actions inside the block, spilling to disk as needed.

    The copy is released when the block ends, also when it ends with an error.
    Results that must outlive the block have to be written or checkpointed
    inside it: a lazy DataFrame used after the block recomputes from the source.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist(blocking=True)


PARTITION_BY_KEY_SQL = (
    "SELECT AIRLINE, COUNT(*) AS flight_count, CAST(1 AS BIGINT) AS n_partitions"
    " FROM flights GROUP BY AIRLINE"
)
