from __future__ import annotations

import random

from pyspark.sql import functions as F

from contrail.operators.airports import airport_code_matches, unify_airport_codes
from contrail.schema import FLIGHT_COLUMNS
from tests.helpers import flights_from, rows_of


def test_numeric_codes_find_their_airports(spark):
    """Made-up airports on a plane; a part of the flights names them by number."""
    rng = random.Random(1)
    places = [(rng.uniform(0, 3000), rng.uniform(0, 3000)) for _ in range(40)]
    letters, numbers = [f"A{i:02}" for i in range(40)], [str(99_000 - 7 * i) for i in range(40)]
    weights = [1 / (i + 1) for i in range(40)]
    rows = []
    for i in range(6000):
        a, b = rng.choices(range(40), weights, k=2)
        codes = numbers if i % 10 == 0 else letters
        distance = round(((places[a][0] - places[b][0]) ** 2 + (places[a][1] - places[b][1]) ** 2) ** 0.5)
        rows.append({"ORIGIN_AIRPORT": codes[a], "DESTINATION_AIRPORT": codes[b], "DISTANCE": distance})
    rows += [{"ORIGIN_AIRPORT": "00001", "DESTINATION_AIRPORT": "00001"}, {"ORIGIN_AIRPORT": "123456"}, {}]
    flights = flights_from(spark, rows)
    matches = airport_code_matches(flights).checkpoint()
    found = {row.numeric_code: row for row in matches.collect()}
    used = {code: sum(code in row.values() for row in rows) for code in [*numbers, "00001"]}
    assert {code: row.n_flights for code, row in found.items()} == {code: n for code, n in used.items() if n}
    given = {code: row.iata_code for code, row in found.items() if row.iata_code}
    assert len(set(given.values())) == len(given)
    right = sum(used[code] for code, letter in given.items() if letters[numbers.index(code)] == letter)
    assert right >= 0.95 * sum(used.values())

    unified = unify_airport_codes(flights, matches)
    assert unified.columns == FLIGHT_COLUMNS
    expected = [r | {k: given.get(r.get(k), r.get(k)) for k in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")} for r in rows]
    assert rows_of(unified) == rows_of(flights_from(spark, expected))
    assert airport_code_matches(flights.limit(0)).count() == 0


def test_repeated_flights_only_change_counts(spark, data_dir):
    flights = spark.read.parquet(f"{data_dir}/sf0.01/flights.parquet")
    once, twice = (airport_code_matches(f) for f in (flights, flights.union(flights)))
    assert rows_of(once.withColumn("n_flights", 2 * F.col("n_flights"))) == rows_of(twice)
