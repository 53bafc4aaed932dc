"""The flight table split by flight month, kept correct while files with late rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from contrail.sources.csv import PARSED_LINES_SQL, parse_lines

#: A load is what was reported in one month.
LOAD = ["report_year", "report_month"]
_SCHEMA = T.StructType(FLIGHT_SCHEMA.fields + [T.StructField(name, T.IntegerType()) for name in LOAD])


def land_by_month(lines: DataFrame, files: DataFrame, table: str) -> None:
    """Add landed CSV lines to the flight table, each flight in the folder of its month.

    `files` names each file's report_year and report_month; files that it lacks are one
    load, with both NULL. Below its flight month, each load has a folder of its own.
    Only folders that get rows are replaced, when all rows are written. So a late row
    costs no rewrite of a month's other rows, and a load that is sent again takes its own
    place. All given loads are landed in one pass over the lines.
    """
    # Each file name once, so that no line is doubled.
    listed = files.groupBy("file_name").agg(F.min(F.struct(*LOAD)).alias("load"))
    rows = parse_lines(lines.join(listed.select("file_name", "load.*"), "file_name", "left"), LOAD)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("YEAR", "MONTH", *LOAD).parquet(table)


def read_by_month(spark: SparkSession, table: str) -> DataFrame:
    """The landed flights, with report_year and report_month. Filters on the months read only their folders."""
    return spark.read.schema(_SCHEMA).parquet(table).select(*FLIGHT_COLUMNS, *LOAD)


def month_changes(landed: DataFrame) -> DataFrame:
    """Per load and flight month: the rows it added, and the month's flights and mean delay from then on.

    Columns: report_year, report_month, YEAR, MONTH, new_rows, flight_count, avg_delay.
    Loads count in the order of their months, those without one last. The running
    totals are sums over loads, not over flights.
    """
    month = ["YEAR", "MONTH"]
    loads = landed.groupBy(*LOAD, *month).agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.count("DEPARTURE_DELAY").alias("n"),
        F.sum("DEPARTURE_DELAY").alias("delay"),
    )
    so_far = Window.partitionBy(*month).orderBy(*(F.col(c).asc_nulls_last() for c in LOAD))
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("n").over(so_far)
    return loads.select(
        *LOAD,
        *month,
        "new_rows",
        F.sum("new_rows").over(so_far).alias("flight_count"),
        F.when(n > 0, F.sum("delay").over(so_far) / n).alias("avg_delay"),
    )


CORRECTED_MONTHS_SQL = (
    "WITH "
    + PARSED_LINES_SQL
    + """, loads AS (
    SELECT report_year, report_month, YEAR, MONTH, COUNT(*) AS new_rows,
        COUNT(DEPARTURE_DELAY) AS n, SUM(DEPARTURE_DELAY) AS delay
    FROM parsed_lines LEFT JOIN flight_files USING (file_name)
    GROUP BY report_year, report_month, YEAR, MONTH
)
SELECT report_year, report_month, YEAR, MONTH, new_rows, CAST(SUM(new_rows) OVER so_far AS BIGINT) AS flight_count,
    CAST(SUM(delay) OVER so_far AS DOUBLE) / NULLIF(SUM(n) OVER so_far, 0) AS avg_delay
FROM loads
WINDOW so_far AS (
    PARTITION BY YEAR, MONTH ORDER BY report_year NULLS LAST, report_month NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
)
"""
)
