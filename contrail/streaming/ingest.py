"""Landing CSV flight files as they arrive, appending to a typed Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contrail.schema import FLIGHT_COLUMNS
from contrail.sources.sinks import refuse_overlap
from contrail.streaming.reports import read_flight_stream


def start_csv_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_location: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append the rows of every new CSV file in `source_dir` to the Parquet table at `table_path`.

    Spark's file sink records each committed micro-batch in the table's
    `_spark_metadata` log and the files already read in the checkpoint, so a
    restart lands each file exactly once; readers of the table see only
    committed batches. A table or checkpoint folder inside the watched folder is refused.
    """
    for target in (table_path, checkpoint_location):
        refuse_overlap(spark, [source_dir], target)
    flights = read_flight_stream(spark, source_dir, "csv", max_files_per_trigger, options)
    return _append(flights, table_path, checkpoint_location, trigger)


def start_distinct_ingest(
    flights: DataFrame, table_path: str, checkpoint_location: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each distinct record of the stream `flights` to the Parquet table at `table_path` once.

    Records are the same when all 31 fields are, NULL matching NULL. A repeat is
    recognised however late it comes, also after a restart, so there is no watermark
    and the state store keeps every distinct record. Over many records, set
    spark.sql.streaming.stateStore.providerClass to the RocksDB provider, which keeps
    them on disk, and spark.sql.shuffle.partitions to their number before the first start.
    """
    distinct = flights.select(*FLIGHT_COLUMNS).dropDuplicates(FLIGHT_COLUMNS)
    return _append(distinct, table_path, checkpoint_location, trigger)


def _append(flights: DataFrame, table_path: str, checkpoint_location: str, trigger: dict | None) -> StreamingQuery:
    return (
        flights.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_location)
        .option("path", table_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
