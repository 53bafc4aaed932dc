"""How late flights leave and arrive, over time, by route and against others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import ROUTE_KEYS
from contrail.operators.quality import flight_date
from contrail.session import checkpoint_dir

#: Size of a quantile sketch: up to about so many delays are kept as they are, and the
#: rank of a quantile is off by far less than a hundredth in larger groups.
SKETCH_SIZE = 1024
#: Arrivals less late than this are on time.
LATE_MINUTES = 15


def delay_quantiles(flights: DataFrame) -> DataFrame:
    """Median and 90th percentile of the departure delay per route and month, and per route and year.

    Columns: ORIGIN_AIRPORT, DESTINATION_AIRPORT, period ('month' or 'year'), YEAR, MONTH
    (NULL for a year), n_delays, median_delay, p90_delay. Flights without a delay are
    left out; NULL is a value of a route, year and month. n_delays is exact. The
    quantiles are delays of the group, read from KLL sketches of bounded size. A
    year's sketch is merged from those of its months, so the flights are read once.
    """
    checkpoint_dir(flights.sparkSession)
    delay = F.col("DEPARTURE_DELAY").cast("long")
    months = flights.where("DEPARTURE_DELAY IS NOT NULL").groupBy(*ROUTE_KEYS, "YEAR", "MONTH")
    months = months.agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(delay, SKETCH_SIZE).alias("sketch")).checkpoint()
    years = months.groupBy(*ROUTE_KEYS, "YEAR").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))

    def report(groups: DataFrame, period: str, month) -> DataFrame:
        quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int") for q in (0.5, 0.9)]
        return groups.select(
            *ROUTE_KEYS,
            F.lit(period).alias("period"),
            "YEAR",
            month.cast("int").alias("MONTH"),
            F.col("n").alias("n_delays"),
            quantiles[0].alias("median_delay"),
            quantiles[1].alias("p90_delay"),
        )

    return report(months, "month", F.col("MONTH")).union(report(years, "year", F.lit(None)))


def rolling_punctuality(flights: DataFrame, days: int = 28) -> DataFrame:
    """(AIRLINE, flight_date, n_flights, on_time_share): arrivals of the last `days` days, for every calendar day.

    From the day of a carrier's first arrival to that of its last, days without flights
    included, unless there is none in the `days` days that end then. Flights without a
    real date or an arrival delay are left out. Each day's sums are added to the days
    that they count for, so no carrier's days have to be in one task.
    """
    daily = flights.where("ARRIVAL_DELAY IS NOT NULL").groupBy("AIRLINE", flight_date().alias("day"))
    daily = daily.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("ARRIVAL_DELAY") < LATE_MINUTES).alias("on_time"))
    daily = daily.where("day IS NOT NULL").withColumn("last", F.max("day").over(Window.partitionBy("AIRLINE")))
    counts_for = F.sequence("day", F.least("last", F.date_add("day", days - 1)))
    return daily.select("AIRLINE", F.explode(counts_for).alias("flight_date"), "n", "on_time").groupBy(
        "AIRLINE", "flight_date"
    ).agg(F.sum("n").alias("n_flights"), (F.sum("on_time") / F.sum("n")).alias("on_time_share"))


def mix_adjusted_delay(flights: DataFrame) -> DataFrame:
    """(AIRLINE, n_delays, avg_delay, expected_delay): a carrier's mean departure delay, and what its airports explain.

    A flight's expected delay is the mean over all flights, of any carrier, from the same
    airport in the same month. Flights without a departure delay are left out; NULL is
    a value of every key. Flights are summed up by carrier, airport and month first;
    all else works on these sums.
    """
    place = ["ORIGIN_AIRPORT", "YEAR", "MONTH"]
    sums = flights.where("DEPARTURE_DELAY IS NOT NULL").groupBy("AIRLINE", *place)
    sums = sums.agg(F.count(F.lit(1)).alias("n"), F.sum("DEPARTURE_DELAY").alias("delay"))
    here = Window.partitionBy(*place)
    sums = sums.withColumn("expected", F.col("n") * F.sum("delay").over(here) / F.sum("n").over(here))
    return sums.groupBy("AIRLINE").agg(
        F.sum("n").alias("n_delays"),
        (F.sum("delay") / F.sum("n")).alias("avg_delay"),
        (F.sum("expected") / F.sum("n")).alias("expected_delay"),
    )


ROLLING_PUNCTUALITY_SQL = """
WITH arrivals AS (
    SELECT AIRLINE, ARRIVAL_DELAY, TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) AS day
    FROM flights
    WHERE ARRIVAL_DELAY IS NOT NULL AND YEAR BETWEEN 1 AND 9999
), days AS (
    SELECT AIRLINE, CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS flight_date
    FROM arrivals
    GROUP BY AIRLINE
)
SELECT d.AIRLINE, flight_date, COUNT(*) AS n_flights,
    COUNT(*) FILTER (WHERE ARRIVAL_DELAY < 15) / COUNT(*) AS on_time_share
FROM days d JOIN arrivals a
    ON d.AIRLINE IS NOT DISTINCT FROM a.AIRLINE AND day BETWEEN flight_date - 27 AND flight_date
GROUP BY d.AIRLINE, flight_date
"""

MIX_ADJUSTED_DELAY_SQL = """
SELECT AIRLINE, COUNT(*) AS n_delays, AVG(DEPARTURE_DELAY) AS avg_delay, AVG(expected) AS expected_delay
FROM (
    SELECT AIRLINE, DEPARTURE_DELAY, AVG(DEPARTURE_DELAY) OVER (PARTITION BY ORIGIN_AIRPORT, YEAR, MONTH) AS expected
    FROM flights
    WHERE DEPARTURE_DELAY IS NOT NULL
)
GROUP BY AIRLINE
"""
