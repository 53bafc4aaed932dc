from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from contrail.operators.punctuality import delay_quantiles, rolling_punctuality
from tests.helpers import flights_from, rows_of


def check_quantiles(rows: list[tuple], flights: list[tuple]) -> None:
    """Each quantile is a delay of its group whose rank is off by 0.01 at most."""
    groups = defaultdict(list)
    for origin, destination, year, month, delay in flights:
        if delay is not None:
            groups[origin, destination, "month", year, month].append(delay)
            groups[origin, destination, "year", year, None].append(delay)
    assert {row[:5]: row[5] for row in rows} == {key: len(delays) for key, delays in groups.items()}
    for row in rows:
        delays = groups[row[:5]]
        for q, value in zip((0.5, 0.9), row[6:]):
            assert value in delays
            assert sum(d < value for d in delays) <= (q + 0.01) * len(delays)
            assert sum(d <= value for d in delays) >= (q - 0.01) * len(delays)
        assert row[6] <= row[7]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_quantiles_of_the_tables(spark, data_dir, sf):
    flights = spark.read.parquet(f"{data_dir}/{sf}/flights.parquet")
    columns = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "YEAR", "MONTH", "DEPARTURE_DELAY"]
    check_quantiles([tuple(r) for r in delay_quantiles(flights).collect()], [tuple(r) for r in flights.select(columns).collect()])


def test_quantiles_of_a_large_group(spark):
    """More delays on one route than a sketch keeps, from many tasks."""
    rows = spark.range(0, 200_000, 1, 16).selectExpr(
        "'A' AS ORIGIN_AIRPORT", "CAST(NULL AS string) AS DESTINATION_AIRPORT", "2021 AS YEAR",
        "CAST(id % 3 AS int) AS MONTH", "CAST(pow(id % 1000, 2) AS int) - 500 AS DEPARTURE_DELAY",
    )
    found = [tuple(r) for r in delay_quantiles(rows).collect()]
    assert len(found) == 4
    check_quantiles(found, [tuple(r) for r in rows.collect()])


def test_days_without_flights(spark):
    def arrival(month: int, day: int, delay: int | None) -> dict:
        return {"YEAR": 2021, "MONTH": month, "DAY": day, "ARRIVAL_DELAY": delay}

    flights = flights_from(spark, [arrival(1, 30, 14), arrival(1, 30, 15), arrival(3, 5, -3), arrival(2, 30, 0), arrival(3, 9, None)])
    found = {row.flight_date: (row.n_flights, row.on_time_share) for row in rolling_punctuality(flights).collect()}
    # 30 January counts up to 26 February; then no flight is left until 5 March.
    assert found == {date(2021, 1, 30 + i): (2, 0.5) for i in (0, 1)} | {date(2021, 2, i): (2, 0.5) for i in range(1, 27)} | {
        date(2021, 3, 5): (1, 1.0)
    }
    assert rows_of(rolling_punctuality(flights.limit(0))) == []
