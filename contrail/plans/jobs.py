"""The report jobs: read flights once, count them and write report folders.

* base_report writes airline_counts, avg_delay and day_counts as plain CSV.
* optimized_report writes airline_stats and busy_routes as gzip CSV.
* full_report writes all five from one read.

Each job reads its input once into a grouping-sets summary (see
contrail.operators.summary): the fact rows are combined inside the scan tasks
and only partial aggregates are shuffled. The summary, one row per group, is
checkpointed, and the report folders are written from it. Report folders are written as concurrent jobs. A job replaces
only its own report folders, refuses an output root that holds its input or
lies inside it, returns the row count and raises every error.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.summary import (
    flight_summary,
    report_from_summary,
    stack_reports,
    summary_sets,
)
from contrail.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from contrail.session import checkpoint_dir
from contrail.sources.csv import parse_lines, read_flights
from contrail.sources.sinks import refuse_overlap, run_concurrently, write_report

BASE_REPORTS = ["airline_counts", "avg_delay", "day_counts"]
OPTIMIZED_REPORTS = ["airline_stats", "busy_routes"]
GZIP_REPORTS = frozenset(OPTIMIZED_REPORTS)


@dataclass
class ReportRun:
    """What a job did: rows read, wall seconds, and the folder of each report."""

    row_count: int
    seconds: float
    folders: dict[str, str] = field(default_factory=dict)
    rows: DataFrame | None = None


def load_flights(spark: SparkSession, source: str | list[str], fmt: str = "csv") -> DataFrame:
    """Flights from CSV files ('csv'), a landed typed table ('parquet'), or a
    Parquet table of landed CSV lines with file_name, line_no and text ('lines')."""
    if fmt == "csv":
        return read_flights(spark, source)
    if fmt == "lines":
        lines = spark.read.parquet(*([source] if isinstance(source, str) else source))
        return parse_lines(lines)
    if fmt == "parquet":
        flights = spark.read.parquet(*([source] if isinstance(source, str) else source))
        missing = [c for c in FLIGHT_COLUMNS if c not in flights.columns]
        if missing:
            raise ValueError(f"{source} lacks flight columns {missing}")
        return flights.select(*[F.col(f.name).cast(f.dataType) for f in FLIGHT_SCHEMA.fields])
    raise ValueError(f"unknown flight format {fmt!r}")


def run_reports(
    flights: DataFrame,
    output_root: str,
    reports: list[str],
    k: int = 10,
    partitions: int | None = None,
    keep_rows: bool = False,
) -> ReportRun:
    """Count `flights` and write each named report under `output_root`.

    The caller checks that output_root does not overlap the input (the jobs
    below do, with refuse_overlap).

    `partitions` hash-partitions the per-airline reports by AIRLINE into that
    many part files, so each code lies in one file. busy_routes is written in
    rank order as one part file. With `keep_rows`, the reports are also
    returned stacked in one table (see stack_reports), with one row per group.
    """
    started = time.time()
    spark = flights.sparkSession
    # Computed in full before any report folder is touched, so that a failed read
    # leaves the earlier reports as they are.
    checkpoint_dir(spark)
    summary = flight_summary(flights, summary_sets(["row_count", *reports])).checkpoint()
    row_count = int(report_from_summary(summary, "row_count").collect()[0]["row_count"])
    folders: dict[str, str] = {}
    writes = []
    for report in reports:
        report_rows = report_from_summary(summary, report, k)
        if partitions and "AIRLINE" in report_rows.columns:
            report_rows = report_rows.repartition(partitions, "AIRLINE")
        path = f"{output_root.rstrip('/')}/{report}"
        codec = "gzip" if report in GZIP_REPORTS else None
        writes.append(lambda df=report_rows, path=path, codec=codec: write_report(df, path, [], codec, computed=True))
        folders[report] = path
    run_concurrently(writes)
    stacked = stack_reports(summary, ["row_count", *reports], k) if keep_rows else None
    return ReportRun(row_count=row_count, seconds=time.time() - started, folders=folders, rows=stacked)


def _sources(source: str | list[str]) -> list[str]:
    return [source] if isinstance(source, str) else list(source)


def base_report(
    spark: SparkSession,
    source: str | list[str],
    output_root: str,
    fmt: str = "csv",
    keep_rows: bool = False,
) -> ReportRun:
    """Row count; flights and mean departure delay per airline; flights per weekday."""
    refuse_overlap(spark, _sources(source), output_root)
    return run_reports(
        load_flights(spark, source, fmt), output_root, BASE_REPORTS, keep_rows=keep_rows
    )


def optimized_report(
    spark: SparkSession,
    source: str | list[str],
    output_root: str,
    partitions: int | None = 8,
    k: int = 10,
    fmt: str = "csv",
    keep_rows: bool = False,
) -> ReportRun:
    """Row count; per-airline count with mean delay; the k busiest routes (gzip)."""
    refuse_overlap(spark, _sources(source), output_root)
    return run_reports(
        load_flights(spark, source, fmt),
        output_root,
        OPTIMIZED_REPORTS,
        k=k,
        partitions=partitions,
        keep_rows=keep_rows,
    )


def full_report(
    spark: SparkSession,
    source: str | list[str],
    output_root: str,
    partitions: int | None = 8,
    k: int = 10,
    fmt: str = "csv",
    keep_rows: bool = False,
) -> ReportRun:
    """All five reports of both jobs and the row count from one read."""
    refuse_overlap(spark, _sources(source), output_root)
    return run_reports(
        load_flights(spark, source, fmt),
        output_root,
        BASE_REPORTS + OPTIMIZED_REPORTS,
        k=k,
        partitions=partitions,
        keep_rows=keep_rows,
    )


def stacked_reports_sql(reports: list[str], k: int = 10) -> str:
    """SQL over a `flights` view for the stacked reports of a job (see stack_reports)."""
    null_s, null_i, null_d = "CAST(NULL AS VARCHAR)", "CAST(NULL AS INTEGER)", "CAST(NULL AS DOUBLE)"
    mean = "CAST(SUM(DEPARTURE_DELAY) AS DOUBLE) / NULLIF(COUNT(DEPARTURE_DELAY), 0)"
    parts = {
        "row_count": f"SELECT 'row_count' AS report, {null_s} AS AIRLINE, {null_i} AS DAY_OF_WEEK,"
        f" {null_s} AS ORIGIN_AIRPORT, {null_s} AS DESTINATION_AIRPORT,"
        f" COUNT(*) AS flight_count, {null_d} AS avg_delay FROM flights",
        "airline_counts": f"SELECT 'airline_counts', AIRLINE, {null_i}, {null_s}, {null_s},"
        f" COUNT(*), {null_d} FROM flights GROUP BY AIRLINE",
        "avg_delay": f"SELECT 'avg_delay', AIRLINE, {null_i}, {null_s}, {null_s},"
        f" CAST(NULL AS BIGINT), {mean} FROM flights GROUP BY AIRLINE",
        "day_counts": f"SELECT 'day_counts', {null_s}, DAY_OF_WEEK, {null_s}, {null_s},"
        f" COUNT(*), {null_d} FROM flights GROUP BY DAY_OF_WEEK",
        "airline_stats": f"SELECT 'airline_stats', AIRLINE, {null_i}, {null_s}, {null_s},"
        f" COUNT(*), {mean} FROM flights GROUP BY AIRLINE",
        "busy_routes": f"SELECT 'busy_routes', {null_s}, {null_i}, ORIGIN_AIRPORT,"
        f" DESTINATION_AIRPORT, flight_count, {null_d} FROM (SELECT ORIGIN_AIRPORT,"
        " DESTINATION_AIRPORT, COUNT(*) AS flight_count FROM flights GROUP BY ORIGIN_AIRPORT,"
        " DESTINATION_AIRPORT ORDER BY flight_count DESC, ORIGIN_AIRPORT ASC NULLS FIRST,"
        f" DESTINATION_AIRPORT ASC NULLS FIRST LIMIT {k}) r",
    }
    return " UNION ALL ".join(parts[r] for r in ["row_count", *reports])


BASE_REPORT_ROWS_SQL = stacked_reports_sql(BASE_REPORTS)
OPTIMIZED_REPORT_ROWS_SQL = stacked_reports_sql(OPTIMIZED_REPORTS)
FULL_REPORT_ROWS_SQL = stacked_reports_sql(BASE_REPORTS + OPTIMIZED_REPORTS)
