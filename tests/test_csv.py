from __future__ import annotations

import os

import duckdb
import pytest

from contrail.schema import FLIGHT_COLUMNS, FLIGHT_HEADER
from contrail.sources import csv
from tests.helpers import duck, duck_over_df, duck_tables, rows_of

GOOD = "2021,1,1,5,AA,100,N1,JFK,LAX,700,705,5,10,715,300,290,270,2475,1045,8,1100,1053,-7,0,0,,,,,,"


def _line(**changes) -> str:
    fields = GOOD.split(",")
    for name, value in changes.items():
        fields[FLIGHT_COLUMNS.index(name)] = value
    return ",".join(fields)


# Made-up landed lines covering each parsing rule. Line 1 of each file is its
# header, whatever it holds.
ODD_LINES = [
    ("a.csv", 1, FLIGHT_HEADER.lower()),
    ("a.csv", 2, GOOD),
    ("a.csv", 3, GOOD),
    ("a.csv", 4, ""),
    ("a.csv", 5, _line(DEPARTURE_DELAY="-5.0")),
    ("a.csv", 6, _line(DEPARTURE_DELAY="NA", AIRLINE="NA")),
    ("a.csv", 7, _line(DISTANCE="2147483648")),
    ("a.csv", 8, _line(DAY=" 5")),
    ("a.csv", 9, _line(DAY="+5", MONTH="007", YEAR="-11")),
    ("a.csv", 10, _line(TAIL_NUMBER='"N1,X"')),
    ("a.csv", 11, _line(TAIL_NUMBER='""', AIRLINE=" aa ")),
    ("a.csv", 12, ",".join(GOOD.split(",")[:20])),
    ("a.csv", 13, GOOD + ",extra,fields"),
    ("a.csv", 14, FLIGHT_HEADER),
    ("a.csv", 15, _line(TAIL_NUMBER="NÄ1０")),
    ("b.csv", 1, "MONTH,YEAR" + FLIGHT_HEADER[len("YEAR,MONTH"):]),
    ("b.csv", 2, GOOD),
    ("b.csv", 3, _line(DEPARTURE_DELAY="2147483647", ARRIVAL_DELAY="-2147483648")),
    ("b.csv", 4, _line(YEAR="")),
    ("c.csv", 1, FLIGHT_HEADER),
]


@pytest.fixture()
def odd_lines(spark):
    return spark.createDataFrame(ODD_LINES, "file_name string, line_no long, text string")


def _write_files(lines, folder):
    by_file: dict[str, list[tuple[int, str]]] = {}
    for name, no, text in lines:
        by_file.setdefault(name, []).append((no, text))
    for name, rows in by_file.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            for _, text in sorted(rows):
                f.write(text + "\n")
    return folder


def test_parse_rules(odd_lines):
    rows = {i: r for i, r in enumerate(csv.parse_lines(odd_lines.orderBy("file_name", "line_no")).collect())}
    assert len(rows) == 16
    by_line = list(rows.values())
    assert by_line[0]["DEPARTURE_DELAY"] == 5 and by_line[0]["AIRLINE"] == "AA"
    assert by_line[2]["DEPARTURE_DELAY"] is None and by_line[2]["YEAR"] == 2021
    assert by_line[3]["DEPARTURE_DELAY"] is None and by_line[3]["AIRLINE"] == "NA"
    assert by_line[4]["DISTANCE"] is None
    assert by_line[5]["DAY"] is None
    assert (by_line[6]["DAY"], by_line[6]["MONTH"], by_line[6]["YEAR"]) == (5, 7, -11)
    assert by_line[7]["TAIL_NUMBER"] == "N1,X" and by_line[7]["ORIGIN_AIRPORT"] == "JFK"
    assert by_line[8]["TAIL_NUMBER"] is None and by_line[8]["AIRLINE"] == " aa "
    assert by_line[9]["SCHEDULED_ARRIVAL"] is None and by_line[9]["TAXI_IN"] == 8
    assert by_line[10]["WEATHER_DELAY"] is None and by_line[10]["AIRLINE"] == "AA"
    assert by_line[11]["YEAR"] is None and by_line[11]["AIRLINE"] == "AIRLINE"
    assert by_line[12]["TAIL_NUMBER"] == "NÄ1０"
    assert by_line[14]["DEPARTURE_DELAY"] == 2147483647 and by_line[14]["ARRIVAL_DELAY"] == -2147483648
    assert by_line[15]["YEAR"] is None and by_line[15]["AIRLINE"] == "AA" and by_line[15]["MONTH"] == 1


def test_malformed_reasons(odd_lines):
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in csv.malformed_lines(odd_lines).collect()}
    assert got == {
        ("a.csv", 5): "bad_integer",
        ("a.csv", 6): "bad_integer",
        ("a.csv", 7): "bad_integer",
        ("a.csv", 8): "bad_integer",
        ("a.csv", 12): "field_count",
        ("a.csv", 13): "field_count",
        ("a.csv", 14): "bad_integer",
    }
    kept = csv.drop_malformed(odd_lines)
    assert kept.count() + len(got) == csv.raw_row_count(odd_lines).collect()[0][0] == 16


def test_drop_malformed_survives_column_pruning(odd_lines):
    kept = csv.drop_malformed(odd_lines)
    assert kept.select("AIRLINE").count() == kept.count() == 9


def test_header_check(odd_lines):
    got = {r["file_name"]: (r["header_ok"], r["data_rows"]) for r in csv.header_check(odd_lines).collect()}
    assert got == {"a.csv": (True, 13), "b.csv": (False, 3), "c.csv": (True, 0)}


def test_sql_states_the_same_rules(odd_lines):
    assert rows_of(csv.malformed_lines(odd_lines)) == duck_over_df(
        csv.CSV_MALFORMED_LINES_SQL, flight_lines=odd_lines
    )
    assert rows_of(csv.drop_malformed(odd_lines)) == duck_over_df(
        csv.CSV_SCAN_DROPMALFORMED_SQL, flight_lines=odd_lines
    )
    scan_sql = "WITH " + csv.PARSED_LINES_SQL + " SELECT " + ", ".join(FLIGHT_COLUMNS) + " FROM parsed_lines"
    assert rows_of(csv.parse_lines(odd_lines)) == duck_over_df(scan_sql, flight_lines=odd_lines)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_line_reports_match_sql(spark, data_dir, sf):
    path = f"{data_dir}/{sf}"
    lines = spark.read.parquet(f"{path}/flight_lines.parquet")
    tables = duck_tables(path, ["flight_lines"])
    assert rows_of(csv.malformed_lines(lines)) == duck(csv.CSV_MALFORMED_LINES_SQL, tables)
    assert rows_of(csv.drop_malformed(lines)) == duck(csv.CSV_SCAN_DROPMALFORMED_SQL, tables)
    assert rows_of(csv.header_check(lines)) == duck(csv.CSV_HEADER_CHECK_SQL, tables)
    assert rows_of(csv.raw_row_count(lines)) == duck(csv.CSV_ROW_COUNT_SQL, tables)


def test_file_reader_equals_line_parser(spark, odd_lines, tmp_dir):
    folder = _write_files(ODD_LINES, tmp_dir + "/landing")
    from_files = csv.read_flights(spark, folder)
    assert rows_of(from_files) == rows_of(csv.parse_lines(odd_lines))
    assert from_files.count() == 16


def test_file_reader_on_landed_data(spark, data_dir, tmp_dir):
    path = f"{data_dir}/sf0.001/flight_lines.parquet"
    lines = duckdb.sql(f"SELECT file_name, line_no, text FROM read_parquet('{path}')").fetchall()
    folder = _write_files(lines, tmp_dir + "/landing")
    table = spark.read.parquet(path)
    assert rows_of(csv.read_flights(spark, folder)) == rows_of(csv.parse_lines(table))


def test_reader_never_infers(spark, tmp_dir):
    folder = _write_files([("x.csv", 1, "a,b"), ("x.csv", 2, "1,2")], tmp_dir + "/landing")
    df = csv.read_flights(spark, folder)
    assert df.columns == FLIGHT_COLUMNS
    row = df.collect()[0]
    assert (row["YEAR"], row["MONTH"], row["DAY"]) == (1, 2, None)


def test_quarantine_writes_both_outputs(spark, odd_lines, tmp_dir):
    malformed, landed = csv.quarantine(odd_lines, tmp_dir + "/out")
    assert malformed.count() == 7 and landed.count() == 9
    assert malformed.columns == ["file_name", "line_no", "text", "reason"]
    assert landed.columns == FLIGHT_COLUMNS
    assert rows_of(landed) == rows_of(csv.drop_malformed(odd_lines))


def test_reader_options_pass_through(spark, tmp_dir):
    import pytest

    folder = _write_files(ODD_LINES, tmp_dir + "/landing")
    permissive = csv.read_flights(spark, folder)
    assert permissive.count() == 16
    strict = csv.read_flights(spark, folder, mode="FAILFAST")
    with pytest.raises(Exception):
        strict.collect()
