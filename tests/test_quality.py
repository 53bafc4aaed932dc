from __future__ import annotations

import pytest

from contrail.operators import aggregates
from tests.helpers import duck, duck_tables, flights_from, rows_of

# Made-up rows: real and impossible dates, NULL date parts, a wrong weekday,
# exact repeats (with NULLs) and a row differing only in case.
ROWS = [
    dict(YEAR=2021, MONTH=1, DAY=1, DAY_OF_WEEK=5, AIRLINE="AA"),  # a Friday
    dict(YEAR=2021, MONTH=1, DAY=1, DAY_OF_WEEK=5, AIRLINE="AA"),
    dict(YEAR=2021, MONTH=1, DAY=1, DAY_OF_WEEK=5, AIRLINE="aa"),
    dict(YEAR=2021, MONTH=1, DAY=2, DAY_OF_WEEK=5, AIRLINE="AA"),  # stored Friday, a Saturday
    dict(YEAR=2021, MONTH=2, DAY=30, DAY_OF_WEEK=2, AIRLINE="AA"),  # no such date
    dict(YEAR=2021, MONTH=13, DAY=1, DAY_OF_WEEK=2, AIRLINE="AA"),
    dict(YEAR=None, MONTH=1, DAY=1, DAY_OF_WEEK=2, AIRLINE="AA"),
    dict(YEAR=2021, MONTH=1, DAY=3, DAY_OF_WEEK=None, AIRLINE="AA"),
    dict(YEAR=2021, MONTH=1, DAY=3, DAY_OF_WEEK=7, AIRLINE=None),
    dict(YEAR=2021, MONTH=1, DAY=3, DAY_OF_WEEK=7, AIRLINE=None),
    dict(YEAR=2021, MONTH=1, DAY=3, DAY_OF_WEEK=7, AIRLINE=None),
]


@pytest.fixture()
def flights(spark):
    return flights_from(spark, ROWS)


def test_month_stats_and_causes_small(spark):
    rows = [
        dict(AIRLINE="AA", YEAR=2021, MONTH=2, CANCELLED=1, DIVERTED=0, DEPARTURE_DELAY=None),
        dict(AIRLINE="AA", YEAR=2021, MONTH=2, CANCELLED=0, DIVERTED=1, DEPARTURE_DELAY=4, ARRIVAL_DELAY=None),
        dict(AIRLINE="AA", YEAR=2021, MONTH=2, CANCELLED=0, DIVERTED=0, DEPARTURE_DELAY=-2, ARRIVAL_DELAY=20,
             AIRLINE_DELAY=15, WEATHER_DELAY=5),
        dict(AIRLINE="AA", YEAR=2021, MONTH=2, CANCELLED=0, DIVERTED=0, DEPARTURE_DELAY=30, ARRIVAL_DELAY=15,
             LATE_AIRCRAFT_DELAY=15),
    ]
    df = flights_from(spark, rows)
    month = aggregates.airline_month_stats(df).collect()[0]
    assert (month["flight_count"], month["cancelled"], month["diverted"]) == (4, 1, 1)
    assert month["cancellation_rate"] == 0.25
    assert month["avg_departure_delay"] == pytest.approx(32 / 3)
    assert month["avg_arrival_delay"] == 17.5
    reasons = aggregates.cancellation_reasons(flights_from(spark, rows + [
        dict(AIRLINE="AA", CANCELLED=1, CANCELLATION_REASON="B"),
        dict(AIRLINE=None, CANCELLED=1, CANCELLATION_REASON=None),
        dict(AIRLINE=None, CANCELLED=0),
    ])).collect()
    assert sorted((r[0] or "", r[1] or "", r[2], r[3]) for r in reasons) == [
        ("", "", 1, 0.5), ("AA", "", 1, 0.2), ("AA", "B", 1, 0.2)
    ]
    causes = aggregates.delay_cause_totals(df).collect()[0]
    assert causes["delayed_arrivals"] == 2
    assert (causes["airline_delay"], causes["weather_delay"], causes["late_aircraft_delay"]) == (15, 5, 15)
    assert causes["security_delay"] is None


@pytest.mark.parametrize(
    "report, sql",
    [
        (aggregates.airline_month_stats, aggregates.AIRLINE_MONTH_STATS_SQL),
        (aggregates.delay_cause_totals, aggregates.DELAY_CAUSE_TOTALS_SQL),
        (aggregates.route_delay_stats, aggregates.ROUTE_DELAY_STATS_SQL),
    ],
)
def test_quality_reports_match_sql(spark, data_dir, report, sql):
    path = f"{data_dir}/sf0.01"
    flights = spark.read.parquet(f"{path}/flights.parquet")
    assert rows_of(report(flights)) == duck(sql, duck_tables(path, ["flights"]))
