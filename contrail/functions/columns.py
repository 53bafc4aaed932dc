"""Orderings and numbering used by the route reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

# A route is a directed (origin, destination) pair of airport codes as stored.
ROUTE_KEYS = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]

# Bits below the partition index in monotonically_increasing_id().
_ROW_BITS = 33


def route_order(count_col: str = "flight_count") -> list[Column]:
    """Busiest first; ties go to the smaller origin, then destination, NULL first.

    Spark compares strings by their UTF-8 bytes, which is Unicode code point order.
    """
    return [
        F.col(count_col).desc(),
        F.col("ORIGIN_AIRPORT").asc_nulls_first(),
        F.col("DESTINATION_AIRPORT").asc_nulls_first(),
    ]


def with_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1..n in a total `order`, without moving them to one task.

    The rows are range-partitioned, sorted within each partition and checkpointed
    together with their partition and index there. A row's position is the number
    of rows in earlier partitions plus its index. Sizes and positions come from that
    one copy, so they always agree. The sizes, one row per partition, are broadcast.
    The result stays in position order across its partitions.

    `order` must be a total order (no two rows equal on it), or positions among
    equal rows are arbitrary.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + in_part + F.lit(1))
        .drop("_part", "_row", "_offset")
    )
