"""All grouped reports of a job from one scan: a grouping-sets aggregate.

A job that needs the row count, the per-airline, per-weekday and per-route
reports reads its input once. Each input row is expanded once per grouping set
inside the scan stage and combined by a partial aggregate there, so only one
small shuffle of partial results happens, whatever the skew of the keys. The
summary rows carry `grouping` (the grouping set's name) to tell a NULL key
apart from a key that the set does not group by.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import ROUTE_KEYS, route_order
from contrail.schema import REPORT_COLUMNS, STACKED_SCHEMA

SUMMARY_KEYS = ["AIRLINE", "DAY_OF_WEEK", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]

# Grouping sets by name, each a list of the keys it groups by.
GROUPING_SETS = {
    "total": [],
    "airline": ["AIRLINE"],
    "day": ["DAY_OF_WEEK"],
    "route": ROUTE_KEYS,
}

# Which grouping set each report is read from.
REPORT_SETS = {
    "row_count": "total",
    "airline_counts": "airline",
    "avg_delay": "airline",
    "airline_stats": "airline",
    "day_counts": "day",
    "busy_routes": "route",
    "route_counts": "route",
}


def _grouping_id(keys: list[str]) -> int:
    """Value of grouping_id() for a set: bit i (from the left) is 1 when key i is not grouped."""
    gid = 0
    for key in SUMMARY_KEYS:
        gid = (gid << 1) | (0 if key in keys else 1)
    return gid


def flight_summary(flights: DataFrame, sets: Iterable[str]) -> DataFrame:
    """Counts and mean departure delay for each named grouping set, in one aggregate.

    Columns: grouping, AIRLINE, DAY_OF_WEEK, ORIGIN_AIRPORT, DESTINATION_AIRPORT,
    flight_count, avg_delay. Keys outside a row's grouping set are NULL.
    """
    names = list(dict.fromkeys(sets))
    grouped = flights.select(*SUMMARY_KEYS, "DEPARTURE_DELAY").groupingSets(
        [[F.col(k) for k in GROUPING_SETS[n]] for n in names], *SUMMARY_KEYS
    )
    agg = grouped.agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.avg("DEPARTURE_DELAY").alias("avg_delay"),
        F.grouping_id().alias("_gid"),
    )
    label: Column = F.lit(None).cast("string")
    for n in names:
        label = F.when(F.col("_gid") == _grouping_id(GROUPING_SETS[n]), F.lit(n)).otherwise(label)
    return agg.select(label.alias("grouping"), *SUMMARY_KEYS, "flight_count", "avg_delay")


def summary_sets(reports: Iterable[str]) -> list[str]:
    """The grouping sets needed to build the given reports."""
    return list(dict.fromkeys(REPORT_SETS[r] for r in reports))


def report_from_summary(summary: DataFrame, report: str, k: int = 10) -> DataFrame:
    """One report, with its own columns, from a summary that holds its grouping set."""
    rows = summary.filter(F.col("grouping") == REPORT_SETS[report])
    if report == "row_count":
        # A global aggregate gives its one row even when there are no flights.
        return rows.agg(F.coalesce(F.sum("flight_count"), F.lit(0)).cast("long").alias("row_count"))
    if report == "airline_counts":
        return rows.select("AIRLINE", "flight_count")
    if report == "avg_delay":
        return rows.select("AIRLINE", "avg_delay")
    if report == "airline_stats":
        return rows.select("AIRLINE", "flight_count", "avg_delay")
    if report == "day_counts":
        return rows.select("DAY_OF_WEEK", "flight_count")
    if report == "busy_routes":
        return rows.select(*ROUTE_KEYS, "flight_count").orderBy(*route_order()).limit(k)
    if report == "route_counts":
        return rows.select(*ROUTE_KEYS, "flight_count")
    raise ValueError(f"unknown report {report!r}")


def stack_frames(parts: dict[str, DataFrame]) -> DataFrame:
    """Stack report DataFrames by name into the common report layout.

    Each part keeps its own key and measure columns; 'row_count' carries its
    count in flight_count. Columns a part lacks are NULL.
    """
    stacked = None
    for report, part in parts.items():
        if report == "row_count":
            part = part.withColumnRenamed("row_count", "flight_count")
        cols = []
        for c in REPORT_COLUMNS:
            if c == "report":
                cols.append(F.lit(report).alias("report"))
            elif c in part.columns:
                cols.append(F.col(c))
            else:
                cols.append(F.lit(None).alias(c))
        part = part.select(*cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STACKED_SCHEMA.fields]
    )


def stack_reports(summary: DataFrame, reports: Iterable[str], k: int = 10) -> DataFrame:
    """Several reports from one summary in one table, one row per report row.

    Columns: report, AIRLINE, DAY_OF_WEEK, ORIGIN_AIRPORT, DESTINATION_AIRPORT,
    flight_count, avg_delay. Each report fills its keys and measures; the other
    columns are NULL. 'row_count' carries the count in flight_count.
    """
    return stack_frames({report: report_from_summary(summary, report, k) for report in reports})
