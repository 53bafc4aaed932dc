"""Landing raw CSV flight records as one typed Parquet table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.csv import parse_lines, read_flights
from contrail.sources.sinks import refuse_overlap


def ingest(spark: SparkSession, source: str | list[str], destination: str, fmt: str = "csv") -> DataFrame:
    """Parse the flights at `source` once and land them as Parquet at `destination`.

    The source is CSV files, or with fmt='lines' a Parquet table of landed CSV
    lines. A table landed there before is replaced when the new one is complete: a
    failed load leaves it as it was, a successful one leaves nothing of it. The source
    is only read; a destination that holds it, or lies inside a source folder, is
    refused. Returns the landed table.
    """
    sources = [source] if isinstance(source, str) else source
    refuse_overlap(spark, sources, destination)
    flights = parse_lines(spark.read.parquet(*sources)) if fmt == "lines" else read_flights(spark, source)
    return replace_table(flights, destination)


def replace_table(rows: DataFrame, destination: str) -> DataFrame:
    """Write `rows` as the table at `destination` in place of an earlier one, as `ingest` says.

    They are written beside it first. If nothing is there, that copy is moved into place.
    Else Spark overwrites the earlier table with it, which only copies Parquet, and the
    first copy goes. Should that step fail, the complete first copy stays.
    """
    spark, staged = rows.sparkSession, f"{destination.rstrip('/')}.new-{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(destination).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(destination)):
        spark.read.parquet(staged).write.mode("overwrite").parquet(destination)
        files.delete(path(staged), True)
    elif not files.rename(path(staged), path(destination)):
        raise OSError(f"could not move {staged} to {destination}")
    return spark.read.parquet(destination)
