from __future__ import annotations

import duckdb

from contrail.operators import lookup
from tests.helpers import duck, duck_over_df, duck_tables, flights_from, norm, rows_of
from tests.test_aggregates import GOLDEN, ODD_CODES


def _tables(spark, path):
    return {t: spark.read.parquet(f"{path}/{t}.parquet") for t in ("flights", "airlines", "airports")}


def test_named_reports_match_sql(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        path = f"{data_dir}/{sf}"
        t = _tables(spark, path)
        tables = duck_tables(path, ["flights", "airlines", "airports"])
        assert rows_of(lookup.airline_stats_named(t["flights"], t["airlines"])) == duck(
            lookup.AIRLINE_STATS_NAMED_SQL, tables
        )
        assert rows_of(lookup.unmatched_codes(t["flights"], t["airlines"], t["airports"])) == duck(
            lookup.UNMATCHED_CODES_SQL, tables
        )
        con = duckdb.connect()
        for name, p in tables.items():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
        ordered = [norm(r) for r in lookup.busy_routes_named(t["flights"], t["airports"]).collect()]
        assert ordered == [norm(r) for r in con.execute(lookup.BUSY_ROUTES_NAMED_SQL).fetchall()]


def test_unmatched_codes_odd_rows(spark):
    flights = flights_from(spark, GOLDEN + ODD_CODES + [
        dict(AIRLINE="ZZ", ORIGIN_AIRPORT="QQQ", DESTINATION_AIRPORT="QQQ"),
        dict(AIRLINE="ZZ", ORIGIN_AIRPORT="QQQ", DESTINATION_AIRPORT="JFK"),
    ])
    airlines = spark.createDataFrame([("AA", "Alpha"), ("DL", "Delta"), ("UA", "United")], "IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame(
        [(c, c.lower()) for c in ["JFK", "LAX", "ATL", "BOS", "DEN", "ORD", "SFO", "SEA", "HOU"]],
        "IATA_CODE string, AIRPORT string",
    )
    got = {(r[0], r[1]): r[2] for r in lookup.unmatched_codes(flights, airlines, airports).collect()}
    # A flight from QQQ to QQQ counts once for QQQ.
    assert got[("airport", "QQQ")] == 2
    assert got[("airline", "ZZ")] == 2 and got[("airline", "WN ")] == 1 and got[("airline", "wn")] == 1
    assert ("airline", None) not in got and ("airport", None) not in got
    assert got[("airport", "hou")] == 1 and got[("airport", "HOU ")] == 1
    assert rows_of(lookup.unmatched_codes(flights, airlines, airports)) == duck_over_df(
        lookup.UNMATCHED_CODES_SQL, flights=flights, airlines=airlines, airports=airports
    )


def test_names_do_not_change_routes(spark):
    flights = flights_from(spark, GOLDEN)
    airports = spark.createDataFrame([("JFK", "Kennedy"), ("LAX", "Los Angeles")], "IATA_CODE string, AIRPORT string")
    got = lookup.busy_routes_named(flights, airports, k=3).collect()
    assert [(r[0], r[1], r[2], r[3], r[4]) for r in got] == [
        ("JFK", "LAX", 3, "Kennedy", "Los Angeles"),
        ("LAX", "JFK", 2, "Los Angeles", "Kennedy"),
        (None, "HOU", 1, None, None),
    ]
