"""Approximate route reports in bounded memory.

busy_routes_approx finds the heaviest routes with frequent-item sketches (Spark's
approx_top_k functions), distinct_routes_approx counts distinct routes with
HyperLogLog sketches (hll_sketch_agg), one per airline and one overall, from one
read of the flights. Both merge their partial sketches in two salted steps, so that
no group gathers every task's sketch in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import ROUTE_KEYS, route_order
from contrail.session import checkpoint_dir

#: Groups of routes from which those for empty places are taken.
SPARE_GROUPS = 4096


def busy_routes_approx(flights: DataFrame, k: int = 10, counters: int = 10_000, salts: int = 64) -> DataFrame:
    """Approximate k busiest routes with estimated flight counts, in rank order.

    A sketch tracks `counters` routes. Each estimate is at least the route's true count,
    and at most 3.5 / counters of all flights above it (0.035% by default). Counts are
    exact while there are no more routes than counters. Ties go to the smaller origin,
    then destination, NULL first. Returns min(k, number of routes) rows.

    A sketch names only routes that surely stand out from its error. If these are fewer
    than k, one route from each of SPARE_GROUPS groups is a candidate for the places
    left, and the flights of these few are counted exactly.
    """
    if not 0 < k <= counters:
        raise ValueError(f"k must be from 1 to the {counters} counters, not {k}")
    checkpoint_dir(flights.sparkSession)
    # One string per route; JSON keeps NULL codes apart from the text 'null'.
    keys = flights.select(F.to_json(F.array(*ROUTE_KEYS)).alias("key"))
    sketches = keys.groupBy((F.spark_partition_id() % salts).alias("salt")).agg(
        F.expr(f"approx_top_k_accumulate(key, {counters})").alias("sketch")
    )
    # Grouped by a constant: without flights there is no sketch to merge.
    top = sketches.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {k})").alias("top"))
    top = top.select(F.inline("top").alias("key", "flight_count")).checkpoint()
    missing = k - top.count()
    if missing:
        others = keys.join(F.broadcast(top), "key", "left_anti")  # at most k rows
        spare = others.groupBy(F.pmod(F.xxhash64("key"), F.lit(SPARE_GROUPS))).agg(F.min("key").alias("key")).select("key")
        counts = keys.join(F.broadcast(spare), "key").groupBy("key").agg(F.count(F.lit(1)).alias("flight_count"))
        top = top.union(counts.orderBy(F.desc("flight_count"), "key").limit(missing))
    codes = F.from_json("key", "array<string>")
    routes = top.select(*(codes[i].alias(name) for i, name in enumerate(ROUTE_KEYS)), "flight_count")
    return routes.orderBy(*route_order())


def distinct_routes_approx(flights: DataFrame, lg_config_k: int = 16, salts: int = 64) -> DataFrame:
    """Estimated number of distinct directed routes per airline code and overall.

    Rows whose origin or destination is NULL have no route. Columns: scope
    ('airline' or 'all'), AIRLINE (NULL on the 'all' row), n_routes.

    One grouping-sets aggregate builds a sketch per airline and one over all
    rows, so the flights are read once. Every scan task contributes a partial
    sketch per group, so a group seen by all tasks (the overall row, or a
    carrier with a third of the rows) would send every one of them to a single
    task. The sketches are therefore merged in two steps: by group and one of
    `salts` buckets of input partitions, then the `salts` partial sketches of a
    group. `lg_config_k` is log2 of the sketch's bucket count: 16 gives about
    0.4% relative standard error in 32 KiB per sketch.
    """
    both = F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull()
    # A 64-bit hash of the pair stands for the route; two routes collide with
    # probability about n^2 / 2^65, far below the sketch's own error.
    route = F.when(both, F.xxhash64(*[F.col(c) for c in ROUTE_KEYS]))
    salted = flights.select(
        "AIRLINE",
        route.alias("_route"),
        (F.spark_partition_id() % salts).alias("_salt"),
    )
    partial = salted.groupingSets(
        [[F.col("AIRLINE"), F.col("_salt")], [F.col("_salt")]], "AIRLINE", "_salt"
    ).agg(
        F.hll_sketch_agg("_route", lg_config_k).alias("_sketch"),
        F.grouping_id().alias("_gid"),
    )
    merged = partial.groupBy("_gid", "AIRLINE").agg(F.hll_union_agg("_sketch").alias("_sketch"))
    found = merged.select(
        F.when(F.col("_gid") == 0, F.lit("airline")).otherwise(F.lit("all")).alias("scope"),
        "AIRLINE",
        F.hll_sketch_estimate("_sketch").cast("long").alias("n_routes"),
    )
    # An empty table has an overall row too.
    none = flights.sparkSession.range(1).selectExpr("'all' AS scope", "CAST(NULL AS STRING) AS AIRLINE", "0L AS n_routes")
    return found.union(none).groupBy("scope", "AIRLINE").agg(F.max("n_routes").alias("n_routes"))


# Exact values the estimates approximate.
EXACT_DISTINCT_ROUTES_SQL = (
    "SELECT 'airline' AS scope, AIRLINE, COUNT(DISTINCT CASE WHEN ORIGIN_AIRPORT IS NOT NULL"
    " AND DESTINATION_AIRPORT IS NOT NULL THEN (ORIGIN_AIRPORT, DESTINATION_AIRPORT) END) AS n_routes"
    " FROM flights GROUP BY AIRLINE UNION ALL SELECT 'all', NULL, COUNT(DISTINCT CASE WHEN"
    " ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL THEN"
    " (ORIGIN_AIRPORT, DESTINATION_AIRPORT) END) FROM flights"
)
