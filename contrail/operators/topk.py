"""Ordered route reports: all routes by rank, and the top k."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.functions.columns import ROUTE_KEYS, route_order, with_position
from contrail.operators.aggregates import route_counts


def sort_routes(routes: DataFrame) -> DataFrame:
    """Route counts ordered busiest first; ties by origin, then destination, NULL first."""
    return routes.orderBy(*route_order())


def top_routes(routes: DataFrame, k: int = 10) -> DataFrame:
    """The first k route-count rows in rank order; never more than k on a tie.

    Plans as a per-partition top-k followed by one merge of k rows per partition,
    never a full sort.
    """
    return sort_routes(routes).limit(k)


def busy_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed routes with their flight counts, in rank order."""
    return top_routes(route_counts(flights), k)


def sorted_routes(flights: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every route with its 1-based rank: busiest first, ties by origin then destination.

    The ranking is distributed (range partitioning plus per-partition offsets),
    so the number of routes is not limited by one task.
    """
    ranked = with_position(route_counts(flights), route_order(), "position", partitions)
    return ranked.select("position", *ROUTE_KEYS, "flight_count")


SORTED_ROUTES_SQL = (
    "SELECT ROW_NUMBER() OVER (ORDER BY flight_count DESC, ORIGIN_AIRPORT ASC NULLS FIRST,"
    " DESTINATION_AIRPORT ASC NULLS FIRST) AS position, ORIGIN_AIRPORT, DESTINATION_AIRPORT,"
    " flight_count FROM (SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, COUNT(*) AS flight_count"
    " FROM flights GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT) r ORDER BY position"
)

BUSY_ROUTES_SQL = (
    "SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, COUNT(*) AS flight_count FROM flights"
    " GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT ORDER BY flight_count DESC,"
    " ORIGIN_AIRPORT ASC NULLS FIRST, DESTINATION_AIRPORT ASC NULLS FIRST LIMIT 10"
)
