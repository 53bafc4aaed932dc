"""Reports joined to the carrier and airport lists, and codes missing from them.

Every join here happens after aggregation, so it joins one row per code or
route, never one row per flight. Spark broadcasts a list if its size is below
spark.sql.autoBroadcastJoinThreshold. Codes match exactly as stored: 'ab' and 'AB ' do not match 'AB',
and a NULL code matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import ROUTE_KEYS, route_order
from contrail.operators.aggregates import airline_stats, route_counts
from contrail.operators.topk import top_routes


def airline_stats_named(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """airline_stats with the carrier name (NULL when the code is not in the list)."""
    names = airlines.select(F.col("IATA_CODE").alias("_code"), F.col("AIRLINE").alias("airline_name"))
    stats = airline_stats(flights)
    return stats.join(names, stats["AIRLINE"] == names["_code"], "left").select(
        "AIRLINE", "airline_name", "flight_count", "avg_delay"
    )


def busy_routes_named(flights: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest routes with origin and destination airport names, in rank order.

    The routes are chosen first; names never change which routes are chosen.
    """
    names = airports.select("IATA_CODE", "AIRPORT")
    top = top_routes(route_counts(flights), k)
    origin = names.select(F.col("IATA_CODE").alias("_o"), F.col("AIRPORT").alias("origin_name"))
    dest = names.select(F.col("IATA_CODE").alias("_d"), F.col("AIRPORT").alias("destination_name"))
    named = top.join(origin, top["ORIGIN_AIRPORT"] == origin["_o"], "left").join(
        dest, F.col("DESTINATION_AIRPORT") == dest["_d"], "left"
    )
    return named.select(*ROUTE_KEYS, "flight_count", "origin_name", "destination_name").orderBy(
        *route_order()
    )


def unmatched_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes used by flights but absent from the lists.

    One row per (kind, code) with n_flights, the rows that use the code in a
    column of that kind; a row with the same airport as origin and destination
    counts once. NULL codes are not listed. Flights are read once and counted by
    carrier and route; only those counts are taken apart into codes.
    """
    keys = ["AIRLINE", *ROUTE_KEYS]
    counts = flights.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def used(kind: str, column: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("code"))

    codes = F.array_distinct(F.array(used("airline", "AIRLINE"), *[used("airport", c) for c in ROUTE_KEYS]))
    by_code = counts.select(F.explode(codes).alias("used"), "n").select("used.*", "n").where("code IS NOT NULL")
    known = airlines.select(F.lit("airline").alias("kind"), F.col("IATA_CODE").alias("code")).union(
        airports.select(F.lit("airport"), "IATA_CODE")
    )
    return by_code.groupBy("kind", "code").agg(F.sum("n").alias("n_flights")).join(known, ["kind", "code"], "left_anti")


AIRLINE_STATS_NAMED_SQL = (
    "SELECT s.AIRLINE, a.AIRLINE AS airline_name, s.flight_count, s.avg_delay FROM"
    " (SELECT AIRLINE, COUNT(*) AS flight_count, CAST(SUM(DEPARTURE_DELAY) AS DOUBLE)"
    " / NULLIF(COUNT(DEPARTURE_DELAY), 0) AS avg_delay FROM flights GROUP BY AIRLINE) s"
    " LEFT JOIN airlines a ON s.AIRLINE = a.IATA_CODE"
)

BUSY_ROUTES_NAMED_SQL = (
    "SELECT r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT, r.flight_count,"
    " o.AIRPORT AS origin_name, d.AIRPORT AS destination_name FROM"
    " (SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, COUNT(*) AS flight_count FROM flights"
    " GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT ORDER BY flight_count DESC,"
    " ORIGIN_AIRPORT ASC NULLS FIRST, DESTINATION_AIRPORT ASC NULLS FIRST LIMIT 10) r"
    " LEFT JOIN airports o ON r.ORIGIN_AIRPORT = o.IATA_CODE"
    " LEFT JOIN airports d ON r.DESTINATION_AIRPORT = d.IATA_CODE"
    " ORDER BY r.flight_count DESC, r.ORIGIN_AIRPORT ASC NULLS FIRST,"
    " r.DESTINATION_AIRPORT ASC NULLS FIRST"
)

UNMATCHED_CODES_SQL = (
    "SELECT 'airline' AS kind, AIRLINE AS code, COUNT(*) AS n_flights FROM flights"
    " WHERE AIRLINE IS NOT NULL AND AIRLINE NOT IN (SELECT IATA_CODE FROM airlines)"
    " GROUP BY AIRLINE"
    " UNION ALL"
    " SELECT 'airport' AS kind, code, COUNT(*) AS n_flights FROM ("
    " SELECT ORIGIN_AIRPORT AS code FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL"
    " UNION ALL SELECT DESTINATION_AIRPORT FROM flights WHERE DESTINATION_AIRPORT IS NOT NULL"
    " AND (ORIGIN_AIRPORT IS NULL OR ORIGIN_AIRPORT <> DESTINATION_AIRPORT)) c"
    " WHERE code NOT IN (SELECT IATA_CODE FROM airports) GROUP BY code"
)
