from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from contrail.operators import aggregates
from contrail.plans import jobs
from contrail.schema import FLIGHT_COLUMNS
from contrail.sources import csv
from contrail.streaming.ingest import start_csv_ingest, start_distinct_ingest
from contrail.streaming.reports import read_flight_stream, read_report_rows, start_report_stream
from tests.helpers import flights_from, rows_of
from tests.test_aggregates import GOLDEN, ODD_CODES
from tests.test_csv import ODD_LINES, _line, _write_files

# Made-up files of one month each; the March file carries rows dated in
# January (late rows) and repeats a line.
LATE_LINES = ODD_LINES + [
    ("d.csv", 1, ODD_LINES[0][2]),
    ("d.csv", 2, _line(MONTH="3", AIRLINE="DL")),
    ("d.csv", 3, _line(MONTH="1", DAY="2", AIRLINE="DL")),
    ("d.csv", 4, _line(MONTH="1", DAY="2", AIRLINE="DL")),
]


def _arrive(staged: str, watched: str, names: list[str]) -> None:
    os.makedirs(watched, exist_ok=True)
    for name in names:
        shutil.copy(os.path.join(staged, name), os.path.join(watched, name))


def _run(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None


def test_report_stream_with_restarts_equals_batch(spark, tmp_dir):
    staged = _write_files(LATE_LINES, tmp_dir + "/staged")
    watched, out, ckpt = tmp_dir + "/incoming", tmp_dir + "/reports", tmp_dir + "/ckpt"
    reports = ["airline_counts", "avg_delay", "day_counts", "airline_stats", "busy_routes"]

    def start():
        stream = read_flight_stream(spark, watched, "csv", max_files_per_trigger=1)
        return start_report_stream(stream, out, ckpt, reports)

    for group in (["d.csv"], ["b.csv", "a.csv"], [], ["c.csv"]):
        _arrive(staged, watched, group)
        _run(start)
    batch = jobs.full_report(spark, staged, tmp_dir + "/batch", keep_rows=True)
    assert rows_of(read_report_rows(spark, out)) == rows_of(batch.rows)
    assert read_report_rows(spark, out).where("report = 'row_count'").collect()[0]["flight_count"] == 19
    for name in reports:
        assert os.path.exists(os.path.join(out, name, "_SUCCESS"))


def test_parquet_stream_counts_each_file_once(spark, tmp_dir):
    table = flights_from(spark, GOLDEN + ODD_CODES)
    staged = tmp_dir + "/staged"
    table.repartition(4).write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.startswith("part-"))
    watched, out, ckpt = tmp_dir + "/incoming", tmp_dir + "/reports", tmp_dir + "/ckpt"

    def start():
        stream = read_flight_stream(spark, watched, "parquet", max_files_per_trigger=1)
        return start_report_stream(stream, out, ckpt, ["airline_stats", "route_counts"], write_csv=False)

    _arrive(staged, watched, parts[:2])
    _run(start)
    _run(start)
    _arrive(staged, watched, parts[2:])
    _run(start)
    rows = read_report_rows(spark, out)
    stats = rows.where("report = 'airline_stats'").select("AIRLINE", "flight_count", "avg_delay")
    routes = rows.where("report = 'route_counts'").select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "flight_count")
    assert rows_of(stats) == rows_of(aggregates.airline_stats(table))
    assert rows_of(routes) == rows_of(aggregates.route_counts(table))


def test_ingest_stream_lands_each_file_once(spark, tmp_dir):
    staged = _write_files(LATE_LINES, tmp_dir + "/staged")
    watched, landed, ckpt = tmp_dir + "/incoming", tmp_dir + "/landed", tmp_dir + "/ckpt"

    def start():
        return start_csv_ingest(spark, watched, landed, ckpt, max_files_per_trigger=1)

    _arrive(staged, watched, ["a.csv", "d.csv"])
    _run(start)
    _run(start)
    _arrive(staged, watched, ["b.csv", "c.csv"])
    _run(start)
    got = spark.read.parquet(landed)
    assert got.columns == FLIGHT_COLUMNS
    lines = spark.createDataFrame(LATE_LINES, "file_name string, line_no long, text string")
    assert rows_of(got) == rows_of(csv.parse_lines(lines))
    assert got.where((F.col("AIRLINE") == "DL") & (F.col("MONTH") == 1)).count() == 2


def test_streams_refuse_output_inside_watched_folder(spark, tmp_dir):
    import pytest

    from contrail.streaming.reports import start_file_report_stream

    watched = tmp_dir + "/incoming"
    os.makedirs(watched)
    with pytest.raises(ValueError):
        start_file_report_stream(spark, watched, watched + "/reports", tmp_dir + "/ckpt", ["airline_stats"])
    with pytest.raises(ValueError):
        start_csv_ingest(spark, watched, tmp_dir + "/table", watched + "/ckpt")


def test_stream_batch_failing_midway_is_replayed_exactly_once(spark, tmp_dir, monkeypatch):
    import pytest

    import contrail.streaming.reports as reports_module

    staged = _write_files(LATE_LINES, tmp_dir + "/staged")
    watched, out, ckpt = tmp_dir + "/incoming", tmp_dir + "/reports", tmp_dir + "/ckpt"
    reports = ["airline_stats", "busy_routes"]
    _arrive(staged, watched, ["a.csv", "b.csv", "c.csv", "d.csv"])
    real_write = reports_module.write_report
    calls = {"n": 0}

    def failing_write(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 3:
            raise OSError("lost the writer")  # made up for the test: a failure inside a batch
        return real_write(*args, **kwargs)

    monkeypatch.setattr(reports_module, "write_report", failing_write)

    def start():
        stream = read_flight_stream(spark, watched, "csv", max_files_per_trigger=2)
        return start_report_stream(stream, out, ckpt, reports)

    query = start()
    with pytest.raises(Exception):
        query.awaitTermination()
    monkeypatch.setattr(reports_module, "write_report", real_write)
    _run(start)
    batch = jobs.optimized_report(spark, staged, tmp_dir + "/batch", keep_rows=True)
    assert rows_of(read_report_rows(spark, out)) == rows_of(batch.rows)


def test_csv_stream_keeps_lines_of_white_space(spark, tmp_dir):
    """Made-up files: lines of spaces, a blank line 1, a repeated header and one line without a break."""
    lines = [("a.csv", 1, "any,header"), ("a.csv", 2, " "), ("a.csv", 3, "2021,1,1"), ("a.csv", 4, ""), ("a.csv", 5, "\t")]
    lines += [("b.csv", 1, ""), ("b.csv", 2, "2021,1,2"), ("b.csv", 3, "any,header"), ("c.csv", 1, "2021,1,3")]
    watched = _write_files(lines, tmp_dir + "/incoming")
    _run(lambda: start_csv_ingest(spark, watched, tmp_dir + "/landed", tmp_dir + "/ckpt"))
    table = spark.createDataFrame(lines, "file_name string, line_no long, text string")
    assert rows_of(spark.read.parquet(tmp_dir + "/landed")) == rows_of(csv.parse_lines(table))
    assert spark.read.parquet(tmp_dir + "/landed").count() == 5


def test_distinct_stream_lands_each_record_once(spark, tmp_dir):
    table = flights_from(spark, GOLDEN + ODD_CODES)
    watched, landed, ckpt = tmp_dir + "/incoming", tmp_dir + "/landed", tmp_dir + "/ckpt"

    def start():
        return start_distinct_ingest(read_flight_stream(spark, watched, "parquet"), landed, ckpt)

    for rows in (table.limit(3), table.union(table), table.limit(2)):
        rows.write.mode("append").parquet(watched)
        _run(start)
    got = spark.read.parquet(landed)
    assert got.columns == FLIGHT_COLUMNS
    assert rows_of(got) == rows_of(table.distinct())
