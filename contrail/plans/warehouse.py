"""Reports over a warehouse folder that holds the tables as `<name>.parquet`.

Each function takes a session and the folder, reads the tables it needs and
returns its report as a DataFrame. Functions that write folders or keep a
checkpoint put them under the session's checkpoint folder, in a new
subfolder per run.

Tables: flights (typed flight records), flight_lines (landed CSV lines:
file_name, line_no, text), airlines (IATA_CODE, AIRLINE) and airports
(IATA_CODE, AIRPORT, CITY, STATE, COUNTRY, LATITUDE, LONGITUDE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import aggregates, airports, approx, connections, forecast, layout, lookup, network, punctuality, quality, topk
from contrail.plans import jobs
from contrail.schema import REPORT_SCHEMAS
from contrail.session import checkpoint_dir, scratch_path
from contrail.sources import csv, months, sinks
from contrail.sources.ingest import ingest as land
from contrail.sources.ingest import replace_table


def table_path(root: str, name: str) -> str:
    """Path of table `name` in the warehouse folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of the warehouse folder."""
    return spark.read.parquet(table_path(root, name))


def flights(spark: SparkSession, root: str) -> DataFrame:
    """The typed flight records, with the 31 columns in file order."""
    return jobs.load_flights(spark, table_path(root, "flights"), "parquet")


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """One row: the number of flight rows."""
    return aggregates.row_count(flights(spark, root))


def airline_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flights per airline code, as reported."""
    return aggregates.airline_counts(flights(spark, root))


def avg_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean departure delay per airline code over its non-NULL delays."""
    return aggregates.avg_delay(flights(spark, root))


def day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flights per stored weekday code."""
    return aggregates.day_counts(flights(spark, root))


def airline_stats(spark: SparkSession, root: str) -> DataFrame:
    """Flight count and mean departure delay per airline code."""
    return aggregates.airline_stats(flights(spark, root))


def route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flights per directed route."""
    return aggregates.route_counts(flights(spark, root))


def sorted_routes(spark: SparkSession, root: str) -> DataFrame:
    """Every route with its rank, busiest first."""
    return topk.sorted_routes(flights(spark, root))


def busy_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest directed routes."""
    return topk.busy_routes(flights(spark, root), k=10)


def partition_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Flights hash-partitioned by airline into 8 partitions; per code, rows and partitions used."""
    return layout.partition_report(flights(spark, root), ("AIRLINE",), n=8)


def cached_airline_stats(spark: SparkSession, root: str) -> DataFrame:
    """airline_stats over a kept copy of the two columns it reads.

    The copy is filled with a row count, the result is checkpointed while the
    copy is kept, and the copy is released before returning.
    """
    checkpoint_dir(spark)
    needed = flights(spark, root).select("AIRLINE", "DEPARTURE_DELAY")
    with layout.cached(needed) as kept:
        kept.count()
        return aggregates.airline_stats(kept).checkpoint(eager=True)


def airline_stats_named(spark: SparkSession, root: str) -> DataFrame:
    """airline_stats with the carrier name from the airlines list."""
    return lookup.airline_stats_named(flights(spark, root), table(spark, root, "airlines"))


def busy_routes_named(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest routes with origin and destination airport names."""
    return lookup.busy_routes_named(flights(spark, root), table(spark, root, "airports"), k=10)


def unmatched_codes(spark: SparkSession, root: str) -> DataFrame:
    """Carrier and airport codes used by flights but missing from the lists."""
    return lookup.unmatched_codes(
        flights(spark, root), table(spark, root, "airlines"), table(spark, root, "airports")
    )


def busy_routes_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ten busiest routes from bounded per-task summaries."""
    return approx.busy_routes_approx(flights(spark, root), k=10)


def distinct_routes_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct routes per airline code and overall."""
    return approx.distinct_routes_approx(flights(spark, root))


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Flights per weekday written as plain CSV and read back."""
    path = scratch_path(spark, "day-counts") + "/day_counts"
    sinks.write_report(aggregates.day_counts(flights(spark, root)), path, [table_path(root, "flights")])
    return sinks.read_report(spark, path, REPORT_SCHEMAS["day_counts"])


def csv_gzip_sink(spark: SparkSession, root: str) -> DataFrame:
    """Per-airline count and mean delay written as gzip CSV and read back."""
    path = scratch_path(spark, "airline-stats") + "/airline_stats"
    sinks.write_report(aggregates.airline_stats(flights(spark, root)), path, [table_path(root, "flights")], "gzip")
    return sinks.read_report(spark, path, REPORT_SCHEMAS["airline_stats"])


def base_report_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The base job over the typed flights table; returns its reports stacked."""
    run = jobs.base_report(
        spark, table_path(root, "flights"), scratch_path(spark, "base-report"), fmt="parquet",
        keep_rows=True,
    )
    return run.rows


def optimized_report_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The optimized job over the typed flights table; returns its reports stacked."""
    run = jobs.optimized_report(
        spark, table_path(root, "flights"), scratch_path(spark, "optimized-report"),
        partitions=8, k=10, fmt="parquet", keep_rows=True,
    )
    return run.rows


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Per landed CSV file: whether its header names the schema, and its data rows."""
    return csv.header_check(table(spark, root, "flight_lines"))


def csv_scan_dropmalformed(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the landed CSV lines that fit the schema."""
    return csv.drop_malformed(table(spark, root, "flight_lines"))


def csv_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed CSV lines and land the rest; returns the quarantined lines."""
    malformed, _ = csv.quarantine(table(spark, root, "flight_lines"), scratch_path(spark, "quarantine"))
    return malformed


# What csv_gzip_sink reads back: airline_stats with surrounding spaces of the code
# removed by the CSV writer, an emptied code reading back as NULL.
AIRLINE_STATS_READ_BACK_SQL = (
    "SELECT NULLIF(trim(AIRLINE), '') AS AIRLINE, COUNT(*) AS flight_count,"
    " CAST(SUM(DEPARTURE_DELAY) AS DOUBLE) / NULLIF(COUNT(DEPARTURE_DELAY), 0) AS avg_delay"
    " FROM flights GROUP BY AIRLINE"
)


def airline_month_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code and month: flights, cancellations, diversions, mean delays."""
    return aggregates.airline_month_stats(flights(spark, root))


def route_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per route: flights, cancellation rate, mean delays."""
    return aggregates.route_delay_stats(flights(spark, root))


def cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code and cancellation reason: cancelled flights and their share."""
    return aggregates.cancellation_reasons(flights(spark, root))


def delay_cause_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code: late arrivals and minutes by delay cause."""
    return aggregates.delay_cause_totals(flights(spark, root))


def weekday_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code: rows whose stored weekday disagrees with the date."""
    return quality.weekday_mismatches(flights(spark, root))


def duplicate_flights(spark: SparkSession, root: str) -> DataFrame:
    """Records that occur more than once, with their number of copies."""
    return quality.duplicate_flights(flights(spark, root))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the landed CSV lines, damaged ones included."""
    return csv.parse_lines(table(spark, root, "flight_lines"))


def csv_row_count(spark: SparkSession, root: str) -> DataFrame:
    """One row: how many rows the landed CSV lines give."""
    return csv.raw_row_count(table(spark, root, "flight_lines"))


def ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the CSV lines as one typed table and read it back."""
    return land(spark, table_path(root, "flight_lines"), scratch_path(spark, "landed") + "/flights", "lines")


def base_report(spark: SparkSession, root: str) -> DataFrame:
    """The base job over the landed CSV lines; returns its reports stacked."""
    out = scratch_path(spark, "base-report")
    return jobs.base_report(spark, table_path(root, "flight_lines"), out, fmt="lines", keep_rows=True).rows


def optimized_report(spark: SparkSession, root: str) -> DataFrame:
    """The optimized job over the landed CSV lines; returns its reports stacked."""
    out = scratch_path(spark, "optimized-report")
    return jobs.optimized_report(spark, table_path(root, "flight_lines"), out, fmt="lines", keep_rows=True).rows


def full_report(spark: SparkSession, root: str) -> DataFrame:
    """Both jobs from one read of the landed CSV lines; returns the reports stacked."""
    out = scratch_path(spark, "full-report")
    return jobs.full_report(spark, table_path(root, "flight_lines"), out, fmt="lines", keep_rows=True).rows


_LINES_AS_FLIGHTS = "WITH " + csv.PARSED_LINES_SQL + ", flights AS (SELECT * FROM parsed_lines) "
BASE_REPORT_SQL = _LINES_AS_FLIGHTS + jobs.BASE_REPORT_ROWS_SQL
OPTIMIZED_REPORT_SQL = _LINES_AS_FLIGHTS + jobs.OPTIMIZED_REPORT_ROWS_SQL
FULL_REPORT_SQL = _LINES_AS_FLIGHTS + jobs.FULL_REPORT_ROWS_SQL


def clean_flights(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records with unified carrier codes and weekdays, written as a table and read back."""
    return replace_table(quality.clean_flights(flights(spark, root)), scratch_path(spark, "clean") + "/flights")


def late_arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: its rows, and how many are dated before the file's month."""
    return quality.late_arrivals_by_month(table(spark, root, "flight_lines"), table(spark, root, "flight_files"))


def delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code: late departures after a late arrival of the same aircraft, and after another."""
    return quality.delay_propagation(flights(spark, root))


def arrival_delay_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Flights from October on with a forecast of their arrival delay, learnt from the months before."""
    return forecast.arrival_delay_forecast(flights(spark, root))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code and airport: planned connections, and those that broke."""
    return connections.missed_connections(flights(spark, root))


def origin_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Every flight with the departure delay last seen at its origin before it was due to leave."""
    return network.origin_congestion(flights(spark, root))


def airport_reach(spark: SparkSession, root: str) -> DataFrame:
    """The fewest flights from each airport to every other that it reaches."""
    return network.airport_reach(flights(spark, root))


def delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per route and month, and per route and year: median and 90th percentile of the departure delay."""
    return punctuality.delay_quantiles(flights(spark, root))


def rolling_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code and calendar day: the share of arrivals on time over the last 28 days."""
    return punctuality.rolling_punctuality(flights(spark, root))


def mix_adjusted_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per airline code: the mean departure delay, and the one to expect at its airports and in its months."""
    return punctuality.mix_adjusted_delay(flights(spark, root))


def corrected_months(spark: SparkSession, root: str) -> DataFrame:
    """Land the CSV lines by flight month; per monthly load, what it changed in each flight month."""
    landed = scratch_path(spark, "by-month") + "/flights"
    months.land_by_month(table(spark, root, "flight_lines"), table(spark, root, "flight_files"), landed)
    return months.month_changes(months.read_by_month(spark, landed))


def airport_code_matches(spark: SparkSession, root: str) -> DataFrame:
    """Write the flights with numeric airport codes replaced by letter codes; returns which stands for which."""
    checkpoint_dir(spark)
    matches = airports.airport_code_matches(flights(spark, root)).checkpoint()
    replace_table(airports.unify_airport_codes(flights(spark, root), matches), scratch_path(spark, "unified") + "/flights")
    return matches
