"""Schemas of the flight records and of the reports built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 fields of a flight record, in file order. CSV fields bind to these by
# position, so the order is part of the format.
FLIGHT_COLUMNS = [
    "YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER",
    "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
    "SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "DEPARTURE_DELAY", "TAXI_OUT",
    "WHEELS_OFF", "SCHEDULED_TIME", "ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "WHEELS_ON", "TAXI_IN", "SCHEDULED_ARRIVAL", "ARRIVAL_TIME",
    "ARRIVAL_DELAY", "DIVERTED", "CANCELLED", "CANCELLATION_REASON",
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY",
    "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]

# The five text fields; every other field is a 32-bit integer.
STRING_COLUMNS = frozenset(
    {"AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLATION_REASON"}
)

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType() if name in STRING_COLUMNS else T.IntegerType(), True)
        for name in FLIGHT_COLUMNS
    ]
)

INT_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in STRING_COLUMNS]

# Column that the CSV parser fills with the raw line when it cannot bind a line.
CORRUPT_COLUMN = "_corrupt_record"

# The header line that names the schema columns in order.
FLIGHT_HEADER = ",".join(FLIGHT_COLUMNS)

# Schemas of the written report folders.
REPORT_SCHEMAS = {
    "airline_counts": "AIRLINE STRING, flight_count BIGINT",
    "avg_delay": "AIRLINE STRING, avg_delay DOUBLE",
    "day_counts": "DAY_OF_WEEK INT, flight_count BIGINT",
    "airline_stats": "AIRLINE STRING, flight_count BIGINT, avg_delay DOUBLE",
    "busy_routes": "ORIGIN_AIRPORT STRING, DESTINATION_AIRPORT STRING, flight_count BIGINT",
}

# Layout that stacks several reports in one table: each report fills only its
# key columns and measures, the rest are NULL.
REPORT_COLUMNS = [
    "report", "AIRLINE", "DAY_OF_WEEK", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
    "flight_count", "avg_delay",
]
STACKED_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("AIRLINE", T.StringType(), True),
        T.StructField("DAY_OF_WEEK", T.IntegerType(), True),
        T.StructField("ORIGIN_AIRPORT", T.StringType(), True),
        T.StructField("DESTINATION_AIRPORT", T.StringType(), True),
        T.StructField("flight_count", T.LongType(), True),
        T.StructField("avg_delay", T.DoubleType(), True),
    ]
)
