from __future__ import annotations

from pyspark.sql import functions as F

from contrail.schema import FLIGHT_COLUMNS
from contrail.sources.csv import parse_lines
from contrail.sources.months import land_by_month, month_changes, read_by_month
from tests.helpers import rows_of


def test_loads_land_one_by_one_or_together(spark, data_dir, tmp_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/flight_lines.parquet")
    files = spark.read.parquet(f"{data_dir}/sf0.001/flight_files.parquet")
    land_by_month(lines, files, tmp_dir + "/together")
    together = read_by_month(spark, tmp_dir + "/together")
    assert rows_of(together.select(*FLIGHT_COLUMNS)) == rows_of(parse_lines(lines))
    early = files.where("report_month <= 6").select("file_name")
    for part in ("left_semi", "left_anti", "left_anti"):  # the last load is sent twice
        land_by_month(lines.join(early, "file_name", part), files, tmp_dir + "/apart")
    apart = read_by_month(spark, tmp_dir + "/apart")
    assert rows_of(apart) == rows_of(together)
    assert rows_of(month_changes(apart)) == rows_of(month_changes(together))


def test_late_rows_touch_only_their_months(spark, tmp_dir):
    """Made-up lines: two files of one month, a late row in a later file, and a file that nobody listed."""
    line = ",".join(["2021", "{}", "1"] + [""] * 8 + ["{}"] + [""] * 19)
    texts = [("a", 1, 10), ("b", 1, 20), ("b", "x", 5), ("c", 1, 60), ("c", 2, ""), ("d", 2, 7)]
    rows = [(name, i + 2, line.format(month, delay)) for i, (name, month, delay) in enumerate(texts)]
    lines = spark.createDataFrame(rows + [("e", 1, "header")], "file_name string, line_no long, text string")
    files = spark.createDataFrame([("a", 2021, 1), ("b", 2021, 1), ("c", 2021, 2)], "file_name string, report_year int, report_month int")
    land_by_month(lines, files, tmp_dir + "/t")
    found = rows_of(month_changes(read_by_month(spark, tmp_dir + "/t")))
    assert found == [
        (2021, 1, 2021, 1, 2, 2, 15.0),
        (2021, 1, 2021, None, 1, 1, 5.0),
        (2021, 2, 2021, 1, 1, 3, 30.0),
        (2021, 2, 2021, 2, 1, 1, None),
        (None, None, 2021, 2, 1, 2, 7.0),
    ]
    january = read_by_month(spark, tmp_dir + "/t").where("MONTH = 1")
    assert all("MONTH=1/" in row[0] for row in january.select(F.input_file_name()).collect())
