"""Whole flight records in a compact form, for reports that compare them in all 31 columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schema import FLIGHT_COLUMNS, INT_COLUMNS, STRING_COLUMNS

_TEXT_COLUMNS = [c for c in FLIGHT_COLUMNS if c in STRING_COLUMNS]


def _packed(flights: DataFrame) -> DataFrame:
    """(small, wide, text): equal for equal records, NULL matching NULL, and different for others.

    A shuffled row takes 8 bytes for every number and 16 for every short text. Here the
    numbers and the lengths of the texts are one array of SMALLINT, and the texts are
    joined. A number that SMALLINT cannot hold is NULL there and stands in `wide`, which
    other records lack.
    """
    numbers = [*map(F.col, INT_COLUMNS), *map(F.octet_length, _TEXT_COLUMNS)]
    any_wide = (F.greatest(*numbers) > 32767) | (F.least(*numbers) < -32768)
    return flights.select(
        F.array(*[n.try_cast("smallint") for n in numbers]).alias("small"),
        F.when(any_wide, F.transform(F.array(*numbers), lambda n: F.when(~n.between(-32768, 32767), n))).alias("wide"),
        F.concat_ws("", *_TEXT_COLUMNS).alias("text"),
    )


def _unpacked() -> list[Column]:
    """The 31 columns of a record from its compact form."""
    names = [*INT_COLUMNS, *_TEXT_COLUMNS]
    numbers = {c: F.coalesce(F.col("wide")[i], F.col("small")[i].cast("int")) for i, c in enumerate(names)}
    columns, start = {c: numbers[c] for c in INT_COLUMNS}, F.lit(1)
    for c in _TEXT_COLUMNS:
        columns[c] = F.substring(F.col("text").cast("binary"), start, numbers[c]).cast("string")
        start = start + F.coalesce(numbers[c], F.lit(0))
    return [columns[c].alias(c) for c in FLIGHT_COLUMNS]


def distinct_records(flights: DataFrame) -> DataFrame:
    """The flights with each record once; records are equal if all 31 columns are, NULL matching NULL.

    One shuffle, of the compact form. Copies are combined within each scan task before it,
    so a record that fills a third of the table reaches its reducer as one row per task.
    """
    return _packed(flights).distinct().select(*_unpacked())


def record_counts(flights: DataFrame, name: str) -> DataFrame:
    """`distinct_records` with the number of copies of each as column `name`."""
    counted = _packed(flights).groupBy("small", "wide", "text").agg(F.count(F.lit(1)).alias(name))
    return counted.select(*_unpacked(), name)
