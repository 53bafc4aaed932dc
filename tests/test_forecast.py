from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators.forecast import FORECAST_COLUMNS, arrival_delay_forecast
from tests.helpers import flights_from, rows_of


def _flight(month, delay, taxi=15, **other):
    row = dict(MONTH=month, DEPARTURE_DELAY=delay, TAXI_OUT=taxi, SCHEDULED_TIME=100, DISTANCE=500)
    return row | dict(ARRIVAL_DELAY=(delay or 0) + (taxi or 0) - 20) | other


TRAINING = [_flight(1 + i % 9, i % 40, 10 + i % 7) for i in range(300)]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_beats_the_departure_delay_as_forecast(spark, data_dir, sf):
    flights = spark.read.parquet(f"{data_dir}/{sf}/flights.parquet")
    forecast = arrival_delay_forecast(flights)
    later = flights.where("MONTH > 9 AND ARRIVAL_DELAY IS NOT NULL").select(*FORECAST_COLUMNS)
    assert rows_of(forecast.drop("predicted_delay")) == rows_of(later)
    assert forecast.where("predicted_delay IS NULL OR isnan(predicted_delay)").isEmpty()
    errors = [F.avg(F.abs(F.col(c) - F.col("ARRIVAL_DELAY"))) for c in ("predicted_delay", "DEPARTURE_DELAY")]
    ours, plain = forecast.where("DEPARTURE_DELAY IS NOT NULL").agg(*errors).first()
    assert ours <= 0.75 * plain


def test_missing_fields_repeats_and_flights_left_out(spark):
    later = [
        _flight(10, 30),
        _flight(10, 30),
        _flight(11, None, None, SCHEDULED_TIME=None, DISTANCE=None),
        _flight(12, 5, ARRIVAL_DELAY=None),
        _flight(None, 5),
    ]
    got = arrival_delay_forecast(flights_from(spark, TRAINING + later)).orderBy("MONTH").collect()
    assert [row.MONTH for row in got] == [10, 10, 11]
    assert got[0].predicted_delay == pytest.approx(25, abs=0.01) == got[1].predicted_delay
    assert got[2].predicted_delay is not None


def test_later_arrivals_do_not_change_forecasts(spark):
    one, other = (
        arrival_delay_forecast(flights_from(spark, [*TRAINING, _flight(12, 9, ARRIVAL_DELAY=late)])).first()
        for late in (-10, 900)
    )
    assert one.predicted_delay == other.predicted_delay


def test_few_or_no_training_flights(spark):
    later = [_flight(10, 30)]
    assert arrival_delay_forecast(flights_from(spark, later)).first().predicted_delay is None
    assert arrival_delay_forecast(flights_from(spark, [_flight(1, 3), *later])).first().predicted_delay is not None
    assert arrival_delay_forecast(flights_from(spark, [])).isEmpty()
