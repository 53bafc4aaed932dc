"""Airports as a network: what one departure tells the next, and how far flights reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import ROUTE_KEYS
from contrail.operators.connections import clock_minutes
from contrail.operators.quality import flight_date
from contrail.schema import FLIGHT_COLUMNS
from contrail.session import checkpoint_dir

#: Distinct routes, at most, to send to every task.
BROADCAST_ROUTES = 1_000_000

_DAY_MINUTES = 24 * 60


def origin_congestion(flights: DataFrame) -> DataFrame:
    """Every flight with airport_delay, the departure delay last seen at its origin before it was due to leave.

    delay_age is how many minutes before that it was seen. A delay is seen when the
    flight has left, but not before that flight was due; of several seen in one minute the
    longest counts. Both are NULL for the first departure of an airport, and for
    flights without an origin, a real date or a planned departure.

    The last delay is sought within an airport's day. Where the day has none yet, that of
    an earlier day is carried over, from a table of one row per airport and day. So a hub
    with a large share of all flights is spread over the calendar.
    """
    due = F.unix_date(flight_date()).cast("long") * _DAY_MINUTES + clock_minutes("SCHEDULED_DEPARTURE")
    timed = flights.select(*FLIGHT_COLUMNS, F.when(F.col("ORIGIN_AIRPORT").isNotNull(), due).alias("at"))
    seen = timed.where("at IS NOT NULL AND DEPARTURE_DELAY IS NOT NULL").select(
        "ORIGIN_AIRPORT", (F.col("at") + F.greatest("DEPARTURE_DELAY", F.lit(0))).alias("at"), F.col("DEPARTURE_DELAY").alias("delay")
    )
    seen = seen.groupBy("ORIGIN_AIRPORT", "at").agg(F.max("delay").alias("delay")).withColumn("seen", F.struct("at", "delay"))

    day = F.floor(F.col("at") / _DAY_MINUTES).alias("date_no")
    legs = timed.where("at IS NOT NULL").withColumn("is_leg", F.lit(True))
    events = legs.unionByName(seen.drop("delay"), allowMissingColumns=True).select("*", day)
    earlier_that_day = Window.partitionBy("ORIGIN_AIRPORT", "date_no").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("last", F.max("seen").over(earlier_that_day)).where("is_leg")

    days = seen.select("ORIGIN_AIRPORT", day, "seen").unionByName(legs.select("ORIGIN_AIRPORT", day), allowMissingColumns=True)
    days = days.groupBy("ORIGIN_AIRPORT", "date_no").agg(F.max("seen").alias("seen"))
    earlier_days = Window.partitionBy("ORIGIN_AIRPORT").orderBy("date_no").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("ORIGIN_AIRPORT", "date_no", F.max("seen").over(earlier_days).alias("carried"))

    last = F.coalesce("last", "carried")
    found = events.join(carried, ["ORIGIN_AIRPORT", "date_no"]).select(
        *FLIGHT_COLUMNS, last["delay"].alias("airport_delay"), (F.col("at") - last["at"]).alias("delay_age")
    )
    return found.unionByName(timed.where("at IS NULL").drop("at"), allowMissingColumns=True)


def airport_reach(flights: DataFrame) -> DataFrame:
    """(ORIGIN_AIRPORT, DESTINATION_AIRPORT, legs): the fewest flights from each airport to every other it reaches.

    Codes are compared as stored, and flights without one of them are left out, as are
    diverted and cancelled ones, which did not make the trip. The search goes one leg
    further at a time, from the pairs that the leg before has reached first, over the
    distinct routes. So its size depends on the number of airports, not of flights. The
    pairs of an origin stay in one task, so what a leg reaches several times is not shuffled.
    """
    checkpoint_dir(flights.sparkSession)
    flown = flights.where("coalesce(CANCELLED, 0) = 0 AND coalesce(DIVERTED, 0) = 0 AND ORIGIN_AIRPORT <> DESTINATION_AIRPORT")
    routes = flown.select(*ROUTE_KEYS).distinct().checkpoint()
    onward = routes.toDF("DESTINATION_AIRPORT", "next")
    if routes.count() <= BROADCAST_ROUTES:
        onward = F.broadcast(onward)
    tasks = flights.sparkSession.sparkContext.defaultParallelism
    reached = latest = routes.withColumn("legs", F.lit(1))
    while not latest.isEmpty():
        further = latest.repartition(tasks, "ORIGIN_AIRPORT").join(onward, "DESTINATION_AIRPORT").where("ORIGIN_AIRPORT <> next")
        further = further.select("ORIGIN_AIRPORT", F.col("next").alias("DESTINATION_AIRPORT"), F.col("legs") + 1).distinct()
        latest = further.toDF(*ROUTE_KEYS, "legs").join(reached, ROUTE_KEYS, "left_anti").checkpoint()
        reached = reached.union(latest)
    return reached


ORIGIN_CONGESTION_SQL = f"""
WITH timed AS (
    SELECT *, CASE WHEN YEAR BETWEEN 1 AND 9999 AND SCHEDULED_DEPARTURE BETWEEN 0 AND 2359 AND SCHEDULED_DEPARTURE % 100 < 60
        THEN (TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) - DATE '1970-01-01') * 1440
            + SCHEDULED_DEPARTURE // 100 * 60 + SCHEDULED_DEPARTURE % 100 END AS due
    FROM flights
), seen AS (
    SELECT ORIGIN_AIRPORT AS airport, due + GREATEST(DEPARTURE_DELAY, 0) AS seen_at, MAX(DEPARTURE_DELAY) AS airport_delay
    FROM timed
    WHERE ORIGIN_AIRPORT IS NOT NULL AND due IS NOT NULL AND DEPARTURE_DELAY IS NOT NULL
    GROUP BY ALL
)
SELECT {", ".join(FLIGHT_COLUMNS)}, airport_delay, due - seen_at AS delay_age
FROM timed ASOF LEFT JOIN seen ON ORIGIN_AIRPORT = airport AND due > seen_at
"""

AIRPORT_REACH_SQL = """
WITH RECURSIVE routes AS (
    SELECT DISTINCT ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination
    FROM flights
    WHERE COALESCE(CANCELLED, 0) = 0 AND COALESCE(DIVERTED, 0) = 0 AND ORIGIN_AIRPORT <> DESTINATION_AIRPORT
), reach(origin, destination, legs) USING KEY (origin, destination) AS (
    SELECT origin, destination, 1 FROM routes
    UNION
    SELECT DISTINCT r.origin, o.destination, r.legs + 1
    FROM reach r JOIN routes o ON r.destination = o.origin
    WHERE r.origin <> o.destination AND NOT EXISTS (
        SELECT 1 FROM recurring.reach k WHERE k.origin = r.origin AND k.destination = o.destination)
)
SELECT origin AS ORIGIN_AIRPORT, destination AS DESTINATION_AIRPORT, legs FROM reach
"""
