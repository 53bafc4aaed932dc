"""Forecast of how late a flight arrives, from what is known at take-off."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known at take-off; together they say how much of the schedule's slack is used up.
FEATURES = ("DEPARTURE_DELAY", "TAXI_OUT", "SCHEDULED_TIME", "DISTANCE")
LAST_TRAINING_MONTH = 9
FORECAST_COLUMNS = (
    "YEAR",
    "MONTH",
    "DAY",
    "AIRLINE",
    "FLIGHT_NUMBER",
    "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT",
    "SCHEDULED_DEPARTURE",
    "DEPARTURE_DELAY",
    "ARRIVAL_DELAY",
)


def arrival_delay_forecast(flights: DataFrame) -> DataFrame:
    """Flights from October on with predicted_delay, the forecast of ARRIVAL_DELAY in minutes.

    A linear model learns from the flights of January to September. Flights without
    a month or an arrival delay are left out. A missing feature counts as its mean over
    the training flights. Without training flights every forecast is NULL.
    """
    arrived = flights.where(F.col("ARRIVAL_DELAY").isNotNull())
    training = arrived.where(F.col("MONTH").between(1, LAST_TRAINING_MONTH))
    later = arrived.where(F.col("MONTH").between(LAST_TRAINING_MONTH + 1, 12))
    n, *means = training.agg(F.count(F.lit(1)), *[F.avg(c) for c in FEATURES]).first()
    if not n:
        return later.select(*FORECAST_COLUMNS, F.lit(None).cast("double").alias("predicted_delay"))

    filled = {f"_{c}": F.coalesce(F.col(c).cast("double"), F.lit(mean or 0.0)) for c, mean in zip(FEATURES, means)}
    features = VectorAssembler(inputCols=list(filled), outputCol="_features")
    # Solved from sums over one pass, whatever the number of flights.
    line = LinearRegression(featuresCol="_features", labelCol="ARRIVAL_DELAY", predictionCol="predicted_delay", solver="normal")
    model = line.fit(features.transform(training.withColumns(filled)))
    return model.transform(features.transform(later.withColumns(filled))).select(*FORECAST_COLUMNS, "predicted_delay")
