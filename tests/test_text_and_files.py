"""Edge cases of number text, JSON text, wall-clock times and CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.json import parse_json_text
from quarry.functions.text import text_to_int, wall_clock
from quarry.sources.tables import read_csv, save_table, write_csv


def test_numbers_are_cut_not_rounded(spark):
    texts = {"12.99999999999": 12, "\t7 \n": 7, ".5": 0, "-.5": 0, "-3.99": -3, "+4": 4, "9999999999": None, "None": None, "1e2": None, "": None, None: None, "007": 7}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", text_to_int("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts


def test_json_is_one_value_and_nothing_else(spark):
    texts = {'{"a":2}': True, '{"a":2} junk': False, '{"a":2},{"a":3}': False, "": False, "nul": False, ' {"a":2} ': True, '{"a":2}]': False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_json_text(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in rows} == texts


def test_wall_clock_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:  # this hour is skipped in Chicago
        rows = spark.createDataFrame([("2025-03-09 02:30:00",), ("2025-03-09",)], "t string").select(wall_clock("t").cast("string").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["t"] for r in rows] == ["2025-03-09 02:30:00", None]


def test_csv_keeps_microseconds(spark, tmp_path):
    time = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    write_csv(spark.createDataFrame([(1, time)], "n int, t timestamp_ntz"), f"{tmp_path}/csv")
    assert read_csv(spark, f"{tmp_path}/csv", schema="n int, t timestamp_ntz").first()["t"] == time


def test_csv_without_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    write_csv(spark.range(20000).selectExpr("id", "concat('a \"b\", ', id) AS t").coalesce(1), f"{tmp_path}/csv")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        whole, split = (read_csv(spark, f"{tmp_path}/csv", schema="id bigint, t string", line_breaks=b) for b in (True, False))
        parts = [df.select(F.spark_partition_id()).distinct().count() for df in (whole, split)]
        assert parts[0] == 1 < parts[1] and split.exceptAll(whole).count() == 0 and split.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_large_csv_tables_are_written_as_many_files(spark, tmp_path):
    rows = 450_000
    write_csv(spark.range(rows).selectExpr("id", "concat('line\\n', id) AS t").coalesce(1), f"{tmp_path}/csv")
    back = read_csv(spark, f"{tmp_path}/csv")
    sizes = [r["count"] for r in back.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(sizes) == 3 and max(sizes) <= 200_000 and sum(sizes) == rows
    assert back.where(F.col("t") == F.concat(F.lit("line\n"), F.col("id"))).count() == rows


def test_partitioned_tables_have_few_files(spark, tmp_path):
    rows = spark.range(2000).select("id", (F.col("id") % 5).alias("year")).repartition(8)
    save_table(rows, f"{tmp_path}/years", partition_by=["year"])
    files = spark.read.parquet(f"{tmp_path}/years").select(F.col("_metadata.file_path")).distinct().count()
    assert files == 5 and spark.read.parquet(f"{tmp_path}/years").count() == 2000


def test_numbers_next_to_control_characters_and_dates_with_line_breaks(spark):
    from quarry.functions.text import parse_local_timestamp, text_to_int, wall_clock

    numbers = [("\x0012\x1f\x7f", 12), (" 12\t\n", 12), ("12\x85", None), ("\xa012", None), ("1\x002", None)]
    rows = spark.createDataFrame(numbers, "t string, n int")
    assert rows.where(~text_to_int("t").eqNullSafe(rows["n"])).count() == 0
    dates = spark.createDataFrame([(t + end,) for t in ("2024-01-02 03:04:05", "2024-01-02T03:04:05.000", "01/02/2024 03:04:05 AM") for end in ("", "\n")], "t string")
    assert dates.where(parse_local_timestamp("t").isNotNull()).count() == 3
    assert dates.where(wall_clock("t").isNotNull()).count() == 1
