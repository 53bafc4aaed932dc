"""Reports kept current while flight records arrive.

A stream reads new files from a watched folder (CSV flight files with a header,
or Parquet flight tables), folds them into the same grouping-sets summary as
the batch jobs, and after every micro-batch rewrites the report folders from
the complete summary. Spark keeps the running totals in its state store and the
list of files already read in the checkpoint folder, so a stopped stream that
is started again with the same checkpoint reads each file exactly once.

Rows are never dropped for their dates: the totals have no time window and no
watermark, so rows that arrive weeks late count like any other. The state
holds one entry per group (airline code, weekday, route), not per flight.

Every micro-batch writes:
* one CSV folder per report under the output root, as the batch jobs write
  them (airline_stats and busy_routes gzip-compressed), and
* `<output_root>/_rows`, all reports stacked (see stack_reports) as Parquet,
  with text exactly as read.
Both are rewritten whole from the complete summary, so replaying a batch after
a failure writes the same content again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.summary import flight_summary, report_from_summary, stack_reports, summary_sets
from contrail.plans.jobs import GZIP_REPORTS
from contrail.schema import FLIGHT_SCHEMA, STACKED_SCHEMA
from contrail.sources.csv import parse_text
from contrail.sources.sinks import refuse_overlap, run_concurrently, write_report


def read_flight_stream(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """New flight files in `source_dir` as a stream with the fixed 31-column schema.

    CSV files are read as text, so that every line counts (see parse_text).
    `options` pass through to Spark's file source, for example
    {"cleanSource": "archive", "sourceArchiveDir": ...} to move read files out
    of a large landing folder so that each listing stays short.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if fmt == "csv":
        return parse_text(reader.text(source_dir))
    if fmt == "parquet":
        return reader.schema(FLIGHT_SCHEMA).parquet(source_dir)
    raise ValueError(f"unknown flight format {fmt!r}")


def _writer(output_root: str, reports: list[str], k: int, write_csv: bool):
    root = output_root.rstrip("/")

    def write(summary: DataFrame, batch_id: int) -> None:
        # Every write (and each part of the stacked rows) reads the batch's
        # summary; keep it and fill it first, so the stateful step runs once
        # per batch. It holds one row per group.
        kept = summary.persist()
        try:
            kept.count()
            writes = [
                lambda: stack_reports(kept, ["row_count", *reports], k)
                .write.mode("overwrite")
                .parquet(f"{root}/_rows")
            ]
            if write_csv:
                for report in reports:
                    codec = "gzip" if report in GZIP_REPORTS else None
                    rows = report_from_summary(kept, report, k)
                    path = f"{root}/{report}"
                    writes.append(lambda rows=rows, path=path, codec=codec: write_report(rows, path, [], codec, True))
            run_concurrently(writes)
        finally:
            kept.unpersist()

    return write


def start_report_stream(
    flights: DataFrame,
    output_root: str,
    checkpoint_location: str,
    reports: list[str],
    k: int = 10,
    write_csv: bool = True,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start keeping `reports` current from the streaming DataFrame `flights`.

    `trigger` is passed to DataStreamWriter.trigger, for example
    {"processingTime": "1 minute"} for a stream that runs until stopped, or
    the default {"availableNow": True} to read what has arrived and stop.
    """
    summary = flight_summary(flights, summary_sets(["row_count", *reports]))
    writer = (
        summary.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(_writer(output_root, list(reports), k, write_csv))
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_report_rows(spark: SparkSession, output_root: str) -> DataFrame:
    """The stacked reports as of the last finished micro-batch."""
    return spark.read.schema(STACKED_SCHEMA).parquet(f"{output_root.rstrip('/')}/_rows")


def start_file_report_stream(
    spark: SparkSession,
    source_dir: str,
    output_root: str,
    checkpoint_location: str,
    reports: list[str],
    fmt: str = "csv",
    k: int = 10,
    write_csv: bool = True,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Keep `reports` current from the flight files arriving in `source_dir`.

    Refuses an output or checkpoint folder inside the watched folder, where the
    stream would read its own output back as flights.
    """
    for target in (output_root, checkpoint_location):
        refuse_overlap(spark, [source_dir], target)
    flights = read_flight_stream(spark, source_dir, fmt, max_files_per_trigger, options)
    return start_report_stream(flights, output_root, checkpoint_location, reports, k, write_csv, trigger)
