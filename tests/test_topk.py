from __future__ import annotations

from pyspark.sql import functions as F

from contrail.functions.columns import route_order, with_position
from contrail.operators import topk
from tests.helpers import duck, duck_tables, flights_from, norm
from tests.test_aggregates import GOLDEN


def test_busy_routes_tie_break(spark):
    got = [(r[0], r[1], r[2]) for r in topk.busy_routes(flights_from(spark, GOLDEN)).collect()]
    assert got == [
        ("JFK", "LAX", 3), ("LAX", "JFK", 2), (None, "HOU", 1), ("00123", "10397", 1),
        ("ATL", "BOS", 1), ("ATL", "DEN", 1), ("DEN", "ORD", 1), ("FLL", "LGA", 1),
        ("LGA", "FLL", 1), ("ORD", "SFO", 1),
    ]


def test_busy_routes_fewer_than_k(spark):
    got = topk.busy_routes(flights_from(spark, GOLDEN[:3]), k=10).collect()
    assert [(r[0], r[1], r[2]) for r in got] == [("JFK", "LAX", 3)]


def test_code_point_order(spark):
    # Code point order puts upper case before lower case and 'Z' before 'a'.
    rows = [dict(ORIGIN_AIRPORT=o, DESTINATION_AIRPORT="X") for o in ["b", "Z", "a", "É", "A"]]
    got = [r[0] for r in topk.busy_routes(flights_from(spark, rows)).collect()]
    assert got == ["A", "Z", "a", "b", "É"]


def test_sorted_routes_order_and_positions(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        path = f"{data_dir}/{sf}"
        flights = spark.read.parquet(f"{path}/flights.parquet")
        got = [norm(r) for r in topk.sorted_routes(flights, partitions=8).collect()]
        expect = duck(topk.SORTED_ROUTES_SQL, duck_tables(path, ["flights"]))
        assert got == sorted(expect, key=lambda r: r[0])


def test_busy_routes_match_sql_in_order(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    flights = spark.read.parquet(f"{path}/flights.parquet")
    got = [norm(r) for r in topk.busy_routes(flights).collect()]
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW flights AS SELECT * FROM read_parquet('{path}/flights.parquet')")
    assert got == [norm(r) for r in con.execute(topk.BUSY_ROUTES_SQL).fetchall()]


def test_with_position_many_partitions(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("flight_count"),
        F.format_string("%05d", "id").alias("ORIGIN_AIRPORT"),
        F.lit("X").alias("DESTINATION_AIRPORT"),
    )
    ranked = with_position(df, route_order(), "position", partitions=13).collect()
    assert [r["position"] for r in ranked] == list(range(1, 5001))
    keys = [(-r["flight_count"], r["ORIGIN_AIRPORT"]) for r in ranked]
    assert keys == sorted(keys)


def test_with_position_empty(spark):
    df = spark.createDataFrame([], "flight_count long, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string")
    assert with_position(df, route_order()).count() == 0


def test_positions_are_gapless_with_a_column_outside_the_order(spark):
    df = spark.range(400_000).select((F.hash("id") % 10_000).alias("size"), "id", F.uuid().alias("extra"))
    ranked = with_position(df, [F.desc("size"), F.asc("id")])
    assert ranked.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()[:] == (400_000, 1, 400_000)
