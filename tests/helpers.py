"""Shared helpers: building flight rows and comparing with DuckDB."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame, SparkSession

from contrail.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA

TABLES = ["flights", "flight_lines", "flight_files", "airlines", "airports"]


def flights_from(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A flights DataFrame from dicts naming some columns; the rest are NULL."""
    full = [tuple(r.get(c) for c in FLIGHT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


def norm(row) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            v = round(v, 9)
        out.append(v)
    return tuple(out)


def sort_key(row) -> tuple:
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((norm(r) for r in df.collect()), key=sort_key)


def duck(sql: str, tables: dict[str, str]) -> list[tuple]:
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=sort_key)


def duck_tables(sf_dir: str, names=TABLES) -> dict[str, str]:
    return {n: f"{sf_dir}/{n}.parquet" for n in names}


def duck_over_df(sql: str, **frames: DataFrame) -> list[tuple]:
    """Run DuckDB SQL over small Spark DataFrames handed over as Arrow tables."""
    con = duckdb.connect()
    for name, df in frames.items():
        con.register(name, df.toArrow())
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=sort_key)


def shuffled_bytes(df: DataFrame) -> int:
    """Run `df` and return the bytes of all rows that its shuffles moved, before compression."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    total, nodes = 0, [plan]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            total += node.metrics().apply("dataSize").value()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total
