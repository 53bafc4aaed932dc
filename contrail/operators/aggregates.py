"""Grouped reports over flight records.

Every report counts all rows: repeated, cancelled, diverted and damaged rows are
flights like any other. Group keys are compared exactly as stored (case and
spaces matter) and NULL is a group of its own. Each report plans as a partial
aggregate inside the scan stage and a final aggregate after one shuffle, so a
carrier or airport holding a large share of the rows is combined within each task
before anything moves.

The *_SQL constants state each report in plain SQL over a `flights` table; the
tests compare the DataFrame results against them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import ROUTE_KEYS


def row_count(flights: DataFrame) -> DataFrame:
    """One row: the number of flight rows, 0 for an empty table."""
    return flights.agg(F.count(F.lit(1)).alias("row_count"))


def summarize(flights: DataFrame, keys: Iterable[str], **measures) -> DataFrame:
    """Group by `keys` and compute each named measure; keys first, then measures."""
    keys = list(keys)
    return flights.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def airline_counts(flights: DataFrame) -> DataFrame:
    """Flights per airline code."""
    return summarize(flights, ["AIRLINE"], flight_count=F.count(F.lit(1)))


def avg_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay per airline code over its non-NULL delays.

    Unrounded; NULL for a code whose every delay is NULL; early departures
    (negative delays) enter as they are.
    """
    return summarize(flights, ["AIRLINE"], avg_delay=F.avg("DEPARTURE_DELAY"))


def day_counts(flights: DataFrame) -> DataFrame:
    """Flights per weekday code as stored, not as derived from the date."""
    return summarize(flights, ["DAY_OF_WEEK"], flight_count=F.count(F.lit(1)))


def airline_stats(flights: DataFrame) -> DataFrame:
    """Flight count and mean departure delay per airline code, in one pass."""
    return summarize(
        flights,
        ["AIRLINE"],
        flight_count=F.count(F.lit(1)),
        avg_delay=F.avg("DEPARTURE_DELAY"),
    )


def route_counts(flights: DataFrame) -> DataFrame:
    """Flights per directed (origin, destination) route over all airlines."""
    return summarize(flights, ROUTE_KEYS, flight_count=F.count(F.lit(1)))


ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM flights"

AIRLINE_COUNTS_SQL = (
    "SELECT AIRLINE, COUNT(*) AS flight_count FROM flights GROUP BY AIRLINE"
)

AVG_DELAY_SQL = (
    "SELECT AIRLINE, CAST(SUM(DEPARTURE_DELAY) AS DOUBLE)"
    " / NULLIF(COUNT(DEPARTURE_DELAY), 0) AS avg_delay FROM flights GROUP BY AIRLINE"
)

DAY_COUNTS_SQL = (
    "SELECT DAY_OF_WEEK, COUNT(*) AS flight_count FROM flights GROUP BY DAY_OF_WEEK"
)

AIRLINE_STATS_SQL = (
    "SELECT AIRLINE, COUNT(*) AS flight_count, CAST(SUM(DEPARTURE_DELAY) AS DOUBLE)"
    " / NULLIF(COUNT(DEPARTURE_DELAY), 0) AS avg_delay FROM flights GROUP BY AIRLINE"
)

ROUTE_COUNTS_SQL = (
    "SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, COUNT(*) AS flight_count"
    " FROM flights GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT"
)


def airline_month_stats(flights: DataFrame) -> DataFrame:
    """Per airline code and stored (YEAR, MONTH): flights, cancellations, diversions, mean delays.

    cancellation_rate is cancelled / flight_count. The mean delays skip NULL
    delays (cancelled and diverted flights mostly have none) and are NULL when
    a group has none.
    """
    return summarize(
        flights,
        ["AIRLINE", "YEAR", "MONTH"],
        flight_count=F.count(F.lit(1)),
        cancelled=F.count(F.when(F.col("CANCELLED") == 1, F.lit(1))),
        diverted=F.count(F.when(F.col("DIVERTED") == 1, F.lit(1))),
        cancellation_rate=F.count(F.when(F.col("CANCELLED") == 1, F.lit(1))) / F.count(F.lit(1)),
        avg_departure_delay=F.avg("DEPARTURE_DELAY"),
        avg_arrival_delay=F.avg("ARRIVAL_DELAY"),
    )


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """Per directed route: flights, cancellation rate and mean departure and arrival delay.

    The route-level companion of airline_stats; the means skip NULL delays.
    """
    cancelled = F.count(F.when(F.col("CANCELLED") == 1, F.lit(1)))
    return summarize(
        flights,
        ROUTE_KEYS,
        flight_count=F.count(F.lit(1)),
        cancellation_rate=cancelled / F.count(F.lit(1)),
        avg_departure_delay=F.avg("DEPARTURE_DELAY"),
        avg_arrival_delay=F.avg("ARRIVAL_DELAY"),
    )


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Per airline code and stored cancellation reason: cancelled flights and their share.

    Counts rows with CANCELLED = 1; the reason is taken as stored (A carrier,
    B weather, C air system, D security), NULL when the carrier gave none.
    share is the count divided by all flights of the airline code. One aggregate
    counts all flights by reason; the code's total comes from its few rows.
    """
    is_cancelled = F.coalesce(F.col("CANCELLED") == 1, F.lit(False))
    counts = flights.groupBy(
        "AIRLINE", is_cancelled.alias("_is"), F.when(is_cancelled, F.col("CANCELLATION_REASON")).alias("CANCELLATION_REASON")
    ).agg(F.count(F.lit(1)).alias("cancelled"))
    share = F.col("cancelled") / F.sum("cancelled").over(Window.partitionBy("AIRLINE"))
    return counts.withColumn("share", share).where("_is").select("AIRLINE", "CANCELLATION_REASON", "cancelled", "share")


DELAY_CAUSES = [
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]


def delay_cause_totals(flights: DataFrame) -> DataFrame:
    """Per airline code: arrivals 15 or more minutes late, and total minutes by delay cause.

    Carriers report the five causes only for such arrivals; a cause total is
    NULL when no row of the group reports that cause.
    """
    measures = {"delayed_arrivals": F.count(F.when(F.col("ARRIVAL_DELAY") >= 15, F.lit(1)))}
    for cause in DELAY_CAUSES:
        measures[cause.lower()] = F.sum(cause).cast("long")
    return summarize(flights, ["AIRLINE"], **measures)


AIRLINE_MONTH_STATS_SQL = (
    "SELECT AIRLINE, YEAR, MONTH, COUNT(*) AS flight_count,"
    " COUNT(*) FILTER (WHERE CANCELLED = 1) AS cancelled,"
    " COUNT(*) FILTER (WHERE DIVERTED = 1) AS diverted,"
    " CAST(COUNT(*) FILTER (WHERE CANCELLED = 1) AS DOUBLE) / COUNT(*) AS cancellation_rate,"
    " CAST(SUM(DEPARTURE_DELAY) AS DOUBLE) / NULLIF(COUNT(DEPARTURE_DELAY), 0) AS avg_departure_delay,"
    " CAST(SUM(ARRIVAL_DELAY) AS DOUBLE) / NULLIF(COUNT(ARRIVAL_DELAY), 0) AS avg_arrival_delay"
    " FROM flights GROUP BY AIRLINE, YEAR, MONTH"
)

DELAY_CAUSE_TOTALS_SQL = (
    "SELECT AIRLINE, COUNT(*) FILTER (WHERE ARRIVAL_DELAY >= 15) AS delayed_arrivals,"
    " CAST(SUM(AIR_SYSTEM_DELAY) AS BIGINT) AS air_system_delay,"
    " CAST(SUM(SECURITY_DELAY) AS BIGINT) AS security_delay,"
    " CAST(SUM(AIRLINE_DELAY) AS BIGINT) AS airline_delay,"
    " CAST(SUM(LATE_AIRCRAFT_DELAY) AS BIGINT) AS late_aircraft_delay,"
    " CAST(SUM(WEATHER_DELAY) AS BIGINT) AS weather_delay"
    " FROM flights GROUP BY AIRLINE"
)

ROUTE_DELAY_STATS_SQL = (
    "SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, COUNT(*) AS flight_count,"
    " CAST(COUNT(*) FILTER (WHERE CANCELLED = 1) AS DOUBLE) / COUNT(*) AS cancellation_rate,"
    " CAST(SUM(DEPARTURE_DELAY) AS DOUBLE) / NULLIF(COUNT(DEPARTURE_DELAY), 0) AS avg_departure_delay,"
    " CAST(SUM(ARRIVAL_DELAY) AS DOUBLE) / NULLIF(COUNT(ARRIVAL_DELAY), 0) AS avg_arrival_delay"
    " FROM flights GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT"
)

CANCELLATION_REASONS_SQL = (
    "SELECT c.AIRLINE, c.CANCELLATION_REASON, c.cancelled,"
    " CAST(c.cancelled AS DOUBLE) / t.n AS share FROM"
    " (SELECT AIRLINE, CANCELLATION_REASON, COUNT(*) AS cancelled FROM flights WHERE CANCELLED = 1"
    " GROUP BY AIRLINE, CANCELLATION_REASON) c"
    " JOIN (SELECT AIRLINE, COUNT(*) AS n FROM flights GROUP BY AIRLINE) t"
    " ON c.AIRLINE IS NOT DISTINCT FROM t.AIRLINE"
)
