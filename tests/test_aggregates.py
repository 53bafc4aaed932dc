from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators import aggregates
from contrail.operators.summary import flight_summary, stack_reports
from tests.helpers import duck, duck_over_df, duck_tables, flights_from, rows_of

# Hand-checkable rows: duplicates, NULL delays, an all-NULL group, a NULL
# airline, NULL weekday and airport, numeric airport codes, and codes that
# differ only in case or a trailing space.
GOLDEN = [
    dict(AIRLINE="AA", DAY_OF_WEEK=1, ORIGIN_AIRPORT="JFK", DESTINATION_AIRPORT="LAX", DEPARTURE_DELAY=10),
    dict(AIRLINE="AA", DAY_OF_WEEK=1, ORIGIN_AIRPORT="JFK", DESTINATION_AIRPORT="LAX", DEPARTURE_DELAY=10),
    dict(AIRLINE="AA", DAY_OF_WEEK=2, ORIGIN_AIRPORT="JFK", DESTINATION_AIRPORT="LAX", DEPARTURE_DELAY=-5),
    dict(AIRLINE="AA", DAY_OF_WEEK=2, ORIGIN_AIRPORT="LAX", DESTINATION_AIRPORT="JFK", DEPARTURE_DELAY=None),
    dict(AIRLINE="DL", DAY_OF_WEEK=3, ORIGIN_AIRPORT="LAX", DESTINATION_AIRPORT="JFK", DEPARTURE_DELAY=0),
    dict(AIRLINE="DL", DAY_OF_WEEK=3, ORIGIN_AIRPORT="ATL", DESTINATION_AIRPORT="BOS", DEPARTURE_DELAY=1),
    dict(AIRLINE="DL", DAY_OF_WEEK=4, ORIGIN_AIRPORT="ATL", DESTINATION_AIRPORT="DEN", DEPARTURE_DELAY=0),
    dict(AIRLINE="UA", DAY_OF_WEEK=4, ORIGIN_AIRPORT="DEN", DESTINATION_AIRPORT="ORD", DEPARTURE_DELAY=-4),
    dict(AIRLINE="UA", DAY_OF_WEEK=5, ORIGIN_AIRPORT="ORD", DESTINATION_AIRPORT="SFO", DEPARTURE_DELAY=-3),
    dict(AIRLINE="UA", DAY_OF_WEEK=5, ORIGIN_AIRPORT="SFO", DESTINATION_AIRPORT="SEA", DEPARTURE_DELAY=None),
    dict(AIRLINE="NK", DAY_OF_WEEK=6, ORIGIN_AIRPORT="FLL", DESTINATION_AIRPORT="LGA", DEPARTURE_DELAY=None),
    dict(AIRLINE="NK", DAY_OF_WEEK=6, ORIGIN_AIRPORT="LGA", DESTINATION_AIRPORT="FLL", DEPARTURE_DELAY=None),
    dict(AIRLINE=None, DAY_OF_WEEK=7, ORIGIN_AIRPORT="SEA", DESTINATION_AIRPORT="ANC", DEPARTURE_DELAY=7),
    dict(AIRLINE="WN", DAY_OF_WEEK=None, ORIGIN_AIRPORT="00123", DESTINATION_AIRPORT="10397", DEPARTURE_DELAY=30),
    dict(AIRLINE="WN", DAY_OF_WEEK=7, ORIGIN_AIRPORT=None, DESTINATION_AIRPORT="HOU", DEPARTURE_DELAY=15),
]
ODD_CODES = [
    dict(AIRLINE="wn", DAY_OF_WEEK=9, ORIGIN_AIRPORT="hou", DESTINATION_AIRPORT="HOU", DEPARTURE_DELAY=1),
    dict(AIRLINE="WN ", DAY_OF_WEEK=0, ORIGIN_AIRPORT="HOU ", DESTINATION_AIRPORT="HOU", DEPARTURE_DELAY=2),
]


@pytest.fixture()
def golden(spark):
    return flights_from(spark, GOLDEN)


def test_airline_stats_golden(golden):
    got = {r["AIRLINE"]: (r["flight_count"], r["avg_delay"]) for r in aggregates.airline_stats(golden).collect()}
    assert got == {
        "AA": (4, 5.0),
        "DL": (3, 1 / 3),
        "UA": (3, -3.5),
        "NK": (2, None),
        "WN": (2, 22.5),
        None: (1, 7.0),
    }


def test_counts_golden(golden):
    assert aggregates.row_count(golden).collect()[0]["row_count"] == 15
    days = {r[0]: r[1] for r in aggregates.day_counts(golden).collect()}
    assert days == {1: 2, 2: 2, 3: 2, 4: 2, 5: 2, 6: 2, 7: 2, None: 1}
    routes = {(r[0], r[1]): r[2] for r in aggregates.route_counts(golden).collect()}
    assert len(routes) == 12
    assert routes[("JFK", "LAX")] == 3 and routes[("LAX", "JFK")] == 2
    assert routes[(None, "HOU")] == 1 and routes[("00123", "10397")] == 1


def test_keys_compare_exactly(spark):
    df = flights_from(spark, GOLDEN + ODD_CODES)
    codes = {r[0] for r in aggregates.airline_counts(df).collect()}
    assert {"WN", "wn", "WN "} <= codes
    days = {r[0] for r in aggregates.day_counts(df).collect()}
    assert {0, 9} <= days


def test_empty_input(spark):
    empty = flights_from(spark, [])
    assert aggregates.row_count(empty).collect()[0]["row_count"] == 0
    for report in (aggregates.airline_counts, aggregates.avg_delay, aggregates.day_counts,
                   aggregates.airline_stats, aggregates.route_counts):
        assert report(empty).count() == 0
    summary = flight_summary(empty, ["total", "airline"])
    stacked = stack_reports(summary, ["row_count", "airline_stats"]).collect()
    assert [(r["report"], r["flight_count"]) for r in stacked] == [("row_count", 0)]


@pytest.mark.parametrize(
    "report, sql",
    [
        (aggregates.row_count, aggregates.ROW_COUNT_SQL),
        (aggregates.airline_counts, aggregates.AIRLINE_COUNTS_SQL),
        (aggregates.avg_delay, aggregates.AVG_DELAY_SQL),
        (aggregates.day_counts, aggregates.DAY_COUNTS_SQL),
        (aggregates.airline_stats, aggregates.AIRLINE_STATS_SQL),
        (aggregates.route_counts, aggregates.ROUTE_COUNTS_SQL),
    ],
)
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_reports_match_sql(spark, data_dir, report, sql, sf):
    path = f"{data_dir}/{sf}"
    flights = spark.read.parquet(f"{path}/flights.parquet")
    assert rows_of(report(flights)) == duck(sql, duck_tables(path, ["flights"]))


def test_golden_matches_sql(spark, golden):
    df = golden.unionByName(flights_from(spark, ODD_CODES))
    assert rows_of(aggregates.airline_stats(df)) == duck_over_df(aggregates.AIRLINE_STATS_SQL, flights=df)
    assert rows_of(aggregates.route_counts(df)) == duck_over_df(aggregates.ROUTE_COUNTS_SQL, flights=df)


def test_counts_sum_to_row_count(spark, data_dir):
    flights = spark.read.parquet(f"{data_dir}/sf0.01/flights.parquet")
    total = aggregates.row_count(flights).collect()[0][0]
    for report in (aggregates.airline_counts, aggregates.day_counts, aggregates.route_counts):
        assert report(flights).agg(F.sum("flight_count")).collect()[0][0] == total


def test_airline_stats_is_counts_joined_to_means(spark, data_dir):
    flights = spark.read.parquet(f"{data_dir}/sf0.01/flights.parquet")
    counts = aggregates.airline_counts(flights)
    means = aggregates.avg_delay(flights)
    joined = counts.join(means, counts["AIRLINE"].eqNullSafe(means["AIRLINE"])).select(
        counts["AIRLINE"], "flight_count", "avg_delay"
    )
    assert rows_of(joined) == rows_of(aggregates.airline_stats(flights))


def test_summary_equals_separate_reports(spark, data_dir):
    flights = spark.read.parquet(f"{data_dir}/sf0.01/flights.parquet")
    summary = flight_summary(flights, ["total", "airline", "day", "route"])
    stacked = stack_reports(summary, ["airline_stats", "day_counts"])
    airline = stacked.where("report = 'airline_stats'").select("AIRLINE", "flight_count", "avg_delay")
    day = stacked.where("report = 'day_counts'").select("DAY_OF_WEEK", "flight_count")
    assert rows_of(airline) == rows_of(aggregates.airline_stats(flights))
    assert rows_of(day) == rows_of(aggregates.day_counts(flights))
