"""contrail: flight-record analytics on Spark.

Reads airline flight records (raw CSV files, a table of landed CSV lines, or the
typed Parquet table), and computes the carrier, weekday and route reports of the
batch jobs, their streaming counterparts, validation reports and lookups. Every
function builds a Spark DataFrame plan; nothing collects fact rows to Spark's driver.
"""

from contrail.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, REPORT_COLUMNS

__all__ = ["FLIGHT_COLUMNS", "FLIGHT_SCHEMA", "REPORT_COLUMNS"]
