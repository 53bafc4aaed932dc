"""Typed scans of raw CSV flight records.

Two inputs carry the same records:

* CSV files, each starting with a header line (`read_flights`). Spark's CSV
  reader drops each file's first line, skips empty lines and binds the fields
  of every other line to the 31-column schema by position. The header names are
  never used, so files whose header is in another case or order read the same.
* A table of landed lines with columns file_name, line_no and text
  (`parse_lines`), as kept by a landing zone that records where each line came
  from. Line 1 of each file is the header; empty lines give no row. Every other
  line is parsed by the same CSV parser as the file reader.

Parsing rules (both inputs): fields split at commas except inside a field
wholly enclosed in double quotes, which loses its quotes; missing fields are
NULL, extra fields are ignored. A text field keeps case, spaces and Unicode;
an empty field or "" is NULL. An integer field that is not an optional sign and
digits within 32-bit range ('NA', '-5.0', ' 5', '2147483648') is NULL and the
row stays.

A line is malformed when it has other than 31 fields ('field_count') or when
an integer field is non-empty and unreadable ('bad_integer').
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import CORRUPT_COLUMN, FLIGHT_COLUMNS, FLIGHT_HEADER, FLIGHT_SCHEMA, STRING_COLUMNS
from contrail.sources.sinks import run_concurrently

LINE_COLUMNS = ["file_name", "line_no", "text"]

_TYPED_WITH_CORRUPT = T.StructType(
    FLIGHT_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)
_TEXT_WITH_CORRUPT = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FLIGHT_COLUMNS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def read_flights(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Scan CSV flight files with the fixed schema; never infers one.

    `path` is a file, a folder (read recursively) or a list of them. Extra
    reader options (for example `mode`) pass through to Spark's CSV reader.
    Only the columns a query uses are parsed. Spark's reader skips lines of white
    space only, and takes the first other line of a file as its header, also where
    line 1 is empty; `parse_lines` keeps every line.
    """
    reader = (
        spark.read.schema(FLIGHT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("recursiveFileLookup", True)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines that give rows: not line 1 of their file and not empty."""
    return lines.where((F.col("line_no") > 1) & (F.col("text") != ""))


def _parsed(lines: DataFrame, schema: T.StructType, alias: str) -> DataFrame:
    return lines.withColumn(alias, F.from_csv(F.col("text"), schema.simpleString(), _PARSE_OPTIONS))


def parse_lines(lines: DataFrame, keep: list[str] = []) -> DataFrame:
    """Typed flight rows from a table of landed CSV lines, one per data line.

    `keep` names other columns of the lines that stay after the flight columns.
    """
    return _typed(data_lines(lines), keep)


def _typed(lines: DataFrame, keep: list[str]) -> DataFrame:
    parsed = _parsed(lines, FLIGHT_SCHEMA, "_r")
    return parsed.select(*[F.col("_r")[c].alias(c) for c in FLIGHT_COLUMNS], *keep)


def parse_text(lines: DataFrame) -> DataFrame:
    """Typed flight rows from CSV files read as text, batch or stream, one per data line.

    `lines` comes from Spark's text source. Line 1 of each file is the first row of the
    part that begins at its start; the rows of a part follow each other. Unlike Spark's
    CSV reader, this keeps lines of white space only.
    """
    part = F.struct("_metadata.file_path", "_metadata.file_block_start")
    begins = F.col("_metadata.file_block_start") == 0
    marked = lines.select(F.xxhash64(part).alias("part"), begins.alias("begins"), F.col("value").alias("text"))

    def without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                parts = batch.column("part").to_numpy()
                first = np.append(parts[0] != last, parts[1:] != parts[:-1])
                last = parts[-1]
                yield batch.filter(pa.array(~(first & batch.column("begins").to_numpy(zero_copy_only=False)))).select(["text"])

    rows = marked.mapInArrow(without_headers, "text string").where("text != ''")
    return _typed(rows, [])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields and `reason` (NULL for a good line).

    Adds the 31 typed columns and `reason` to file_name, line_no and text. The
    typed parse flags a line when its field count is off or an integer field
    fails. Only for a flagged line, a text-only parse of the same line tells the
    two apart: it flags nothing but a wrong field count.
    """
    typed = _parsed(data_lines(lines), _TYPED_WITH_CORRUPT, "_t")
    flagged = F.col("_t")[CORRUPT_COLUMN].isNotNull()
    count_off = F.from_csv(F.col("text"), _TEXT_WITH_CORRUPT.simpleString(), _PARSE_OPTIONS)[CORRUPT_COLUMN]
    reason = F.when(
        flagged,
        F.when(count_off.isNotNull(), F.lit("field_count")).otherwise(F.lit("bad_integer")),
    )
    return typed.select(
        *LINE_COLUMNS,
        *[F.col("_t")[c].alias(c) for c in FLIGHT_COLUMNS],
        reason.alias("reason"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit the schema: file_name, line_no, text, reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Typed rows of the data lines that are not malformed; repeats stay.

    One parse per line: a line is good exactly when the typed parse flags
    nothing.
    """
    typed = _parsed(data_lines(lines), _TYPED_WITH_CORRUPT, "_t")
    return typed.where(F.col("_t")[CORRUPT_COLUMN].isNull()).select(
        *[F.col("_t")[c].alias(c) for c in FLIGHT_COLUMNS]
    )


def quarantine(lines: DataFrame, output_root: str) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into a quarantine folder and a landed table of good rows.

    Writes `<output_root>/malformed` (file_name, line_no, text, reason) and
    `<output_root>/flights` (typed rows of the good lines) as Parquet, and
    returns both read back. Each output is one pass that reads and parses the
    lines (parsing is cheaper than writing and re-reading a parsed copy); the
    two passes run as concurrent jobs. Both outputs are replaced whole.
    """
    spark = lines.sparkSession
    root = output_root.rstrip("/")
    run_concurrently(
        [
            lambda: malformed_lines(lines).write.mode("overwrite").parquet(f"{root}/malformed"),
            lambda: drop_malformed(lines).write.mode("overwrite").parquet(f"{root}/flights"),
        ]
    )
    return spark.read.parquet(f"{root}/malformed"), spark.read.parquet(f"{root}/flights")


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: whether line 1 names the 31 columns in order, and its data row count.

    header_ok compares line 1 with the schema's header ignoring case only;
    a file without a line 1 is not ok. data_rows counts the lines that give rows.
    """
    is_header = F.col("line_no") == 1
    ok = F.lower(F.col("text")) == F.lit(FLIGHT_HEADER.lower())
    is_data = (F.col("line_no") > 1) & (F.col("text") != "")
    return lines.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(is_header, ok)), F.lit(False)).alias("header_ok"),
        F.count(F.when(is_data, F.lit(1))).cast("long").alias("data_rows"),
    )


def raw_row_count(lines: DataFrame) -> DataFrame:
    """One row: the number of data lines, damaged ones included."""
    return data_lines(lines).agg(F.count(F.lit(1)).alias("row_count"))


CSV_ROW_COUNT_SQL = (
    "SELECT COUNT(*) AS row_count FROM flight_lines WHERE line_no > 1 AND text <> ''"
)

CSV_HEADER_CHECK_SQL = (
    "SELECT file_name, COALESCE(BOOL_OR(line_no = 1 AND lower(text) = lower('"
    + FLIGHT_HEADER
    + "')), FALSE) AS header_ok, COUNT(*) FILTER (WHERE line_no > 1 AND text <> '')"
    " AS data_rows FROM flight_lines GROUP BY file_name"
)


def _parsed_lines_sql() -> str:
    """SQL for a `parsed_lines` view over `flight_lines`, stating the parsing rules.

    Columns: file_name, line_no, text, the 31 typed flight columns and reason.
    """
    # Every field, the first included, follows a comma once the line gets a
    # leading one; no match is empty, so none is skipped.
    split = "regexp_extract_all(',' || text, ',(\"[^\"]*\"|[^,]*)', 1)"
    raw = []
    for i, _ in enumerate(FLIGHT_COLUMNS, start=1):
        f = f"f[{i}]"
        unquoted = (
            f"CASE WHEN length({f}) >= 2 AND {f} LIKE '\"%\"'"
            f" THEN substr({f}, 2, length({f}) - 2) ELSE {f} END"
        )
        raw.append(f"NULLIF({unquoted}, '') AS v{i}")
    typed, bad = [], []
    for i, name in enumerate(FLIGHT_COLUMNS, start=1):
        if name in STRING_COLUMNS:
            typed.append(f"v{i} AS {name}")
        else:
            value = f"CASE WHEN regexp_full_match(v{i}, '[+-]?[0-9]+') THEN TRY_CAST(v{i} AS INTEGER) END"
            typed.append(f"{value} AS {name}")
            bad.append(f"(v{i} IS NOT NULL AND ({value}) IS NULL)")
    return (
        "parsed_lines AS (SELECT file_name, line_no, text, "
        + ", ".join(typed)
        + ", CASE WHEN n_fields <> 31 THEN 'field_count' WHEN "
        + " OR ".join(bad)
        + " THEN 'bad_integer' END AS reason FROM (SELECT file_name, line_no, text, len(f) AS n_fields, "
        + ", ".join(raw)
        + f" FROM (SELECT file_name, line_no, text, {split} AS f FROM flight_lines"
        " WHERE line_no > 1 AND text <> '') s) v)"
    )


# A `parsed_lines` view (for a WITH clause) that applies the parsing rules above.
PARSED_LINES_SQL = _parsed_lines_sql()

CSV_SCAN_DROPMALFORMED_SQL = (
    "WITH " + PARSED_LINES_SQL + " SELECT " + ", ".join(FLIGHT_COLUMNS)
    + " FROM parsed_lines WHERE reason IS NULL"
)

CSV_MALFORMED_LINES_SQL = (
    "WITH " + PARSED_LINES_SQL
    + " SELECT file_name, line_no, text, reason FROM parsed_lines WHERE reason IS NOT NULL"
)

CSV_SCAN_SQL = "WITH " + PARSED_LINES_SQL + " SELECT " + ", ".join(FLIGHT_COLUMNS) + " FROM parsed_lines"
