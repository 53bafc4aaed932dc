"""Connections between flights of a carrier, and those that break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.records import distinct_records
from contrail.operators.quality import flight_date
from contrail.session import checkpoint_dir

#: Minutes between the planned arrival and the planned departure of a connection.
LEAST_MINUTES, MOST_MINUTES = 30, 180


def clock_minutes(column: str) -> Column:
    """Minutes after midnight of a clock time HHMM; NULL if there is no such time."""
    time = F.col(column)
    return F.when(time.between(0, 2359) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100)


def missed_connections(flights: DataFrame) -> DataFrame:
    """(AIRLINE, airport, connections, missed): planned connections, and those whose first flight came too late.

    A connection is a flight into an airport and one of the same carrier out of it,
    planned to leave LEAST_MINUTES to MOST_MINUTES after the first is due. It is missed
    if the first arrives after the second has left. Equal records count once. Flights
    without a real date, a planned departure or the delay that counts are left out, and
    so are arrivals without a planned time.

    Flights with equal planned and real times are counted before they are joined, and
    the join is by carrier, airport and a stretch of time, so a hub or carrier with many
    flights is spread over the calendar. Only sums leave the join.
    """
    checkpoint_dir(flights.sparkSession)
    departs, arrives = clock_minutes("SCHEDULED_DEPARTURE"), clock_minutes("SCHEDULED_ARRIVAL")
    midnight = F.unix_date(flight_date()).cast("long") * 24 * 60
    next_day = F.when(F.col("SCHEDULED_ARRIVAL") < F.col("SCHEDULED_DEPARTURE"), 24 * 60).otherwise(0)

    def event(inbound: bool, airport: str, planned: Column, delay: str) -> Column:
        return F.struct(
            F.lit(inbound).alias("inbound"),
            F.col(airport).alias("airport"),
            planned.alias("planned"),
            F.col(delay).alias("delay"),
        )

    legs = flights.where(F.col("AIRLINE").isNotNull() & midnight.isNotNull() & departs.isNotNull())
    both = F.array(
        event(True, "DESTINATION_AIRPORT", midnight + arrives + next_day, "ARRIVAL_DELAY"),
        event(False, "ORIGIN_AIRPORT", midnight + departs, "DEPARTURE_DELAY"),
    )
    events = distinct_records(legs).select("AIRLINE", F.inline(both)).dropna()
    events = events.groupBy(events.columns).agg(F.count(F.lit(1)).alias("n")).checkpoint()

    earliest, latest = F.col("due") + LEAST_MINUTES, F.col("due") + MOST_MINUTES
    stretches = F.sequence(F.floor(earliest / MOST_MINUTES), F.floor(latest / MOST_MINUTES))
    inbound = events.where("inbound").selectExpr("AIRLINE", "airport", "planned AS due", "delay AS delay_in", "n AS n_in")
    inbound = inbound.withColumn("stretch", F.explode(stretches))
    onward = events.where("NOT inbound").withColumn("stretch", F.floor(F.col("planned") / MOST_MINUTES))
    pairs = inbound.join(onward, ["AIRLINE", "airport", "stretch"]).where(F.col("planned").between(earliest, latest))
    weight = F.col("n_in") * F.col("n")
    late = F.col("due") + F.col("delay_in") > F.col("planned") + F.col("delay")
    return pairs.groupBy("AIRLINE", "airport").agg(
        F.sum(weight).alias("connections"),
        F.sum(F.when(late, weight).otherwise(0)).alias("missed"),
    )


MISSED_CONNECTIONS_SQL = """
WITH legs AS (
    SELECT DISTINCT *,
        TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) - DATE '1970-01-01' AS date_no
    FROM flights
    WHERE YEAR BETWEEN 1 AND 9999 AND SCHEDULED_DEPARTURE BETWEEN 0 AND 2359 AND SCHEDULED_DEPARTURE % 100 < 60
), inbound AS (
    SELECT AIRLINE, DESTINATION_AIRPORT AS airport, ARRIVAL_DELAY AS delay,
        (date_no + CASE WHEN SCHEDULED_ARRIVAL < SCHEDULED_DEPARTURE THEN 1 ELSE 0 END) * 1440
            + SCHEDULED_ARRIVAL // 100 * 60 + SCHEDULED_ARRIVAL % 100 AS due
    FROM legs
    WHERE date_no IS NOT NULL AND SCHEDULED_ARRIVAL BETWEEN 0 AND 2359 AND SCHEDULED_ARRIVAL % 100 < 60
        AND ARRIVAL_DELAY IS NOT NULL
), onward AS (
    SELECT AIRLINE, ORIGIN_AIRPORT AS airport, DEPARTURE_DELAY AS delay,
        date_no * 1440 + SCHEDULED_DEPARTURE // 100 * 60 + SCHEDULED_DEPARTURE % 100 AS leaves
    FROM legs
    WHERE date_no IS NOT NULL AND DEPARTURE_DELAY IS NOT NULL
)
SELECT AIRLINE, airport, COUNT(*) AS connections,
    COUNT(*) FILTER (WHERE due + i.delay > leaves + o.delay) AS missed
FROM inbound i JOIN onward o USING (AIRLINE, airport)
WHERE leaves BETWEEN due + 30 AND due + 180
GROUP BY AIRLINE, airport
"""
