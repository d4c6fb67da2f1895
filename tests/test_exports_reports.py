"""Written-and-read-back jobs and run-metric reports."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.prepare import copies_row_key
from quarry.plans import exports, run_reports


@pytest.mark.parametrize("which", ["small", "odd"])
def test_row_key_dense_and_ordered(spark, request, which):
    source = request.getfixturevalue(which)
    keys = exports.crash_row_key(spark, source).orderBy("row_key").collect()
    assert [r.row_key for r in keys] == list(range(len(keys)))
    ids = [r.crash_id for r in keys]
    assert ids == sorted(ids)


def test_row_key_spreads_a_hot_key_and_ignores_partitioning(spark):
    # Made-up table: one key repeated many times (identical copies) among unique keys.
    rows = [(5, "hot")] * 250 + [(i, "x") for i in range(10, 60)] + [(1, "a")]
    df = spark.createDataFrame(rows, "id long, v string")
    a = copies_row_key(df, "id", chunk=40).orderBy("row_key").collect()
    b = copies_row_key(df.repartition(5), "id", chunk=7).orderBy("row_key").collect()
    assert [(r.row_key, r.id) for r in a] == [(r.row_key, r.id) for r in b]
    assert [r.row_key for r in a] == list(range(len(rows)))
    assert [r.id for r in a][:252] == [1] + [5] * 250 + [10]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_csv_roundtrip_keeps_values(spark, request, which):
    source = request.getfixturevalue(which)
    back = exports.crimes_csv_roundtrip(spark, source)
    original = spark.read.parquet(f"{source}/crimes.parquet")
    assert back.columns == original.columns
    types = dict(back.dtypes)
    assert types["OBJECTID"] == "bigint" and types["REPORT_DATE"] == "timestamp"
    assert types["OCC_DAY"] == "string" and types["LAT_WGS84"] == "double"
    expected = original.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                 if t == "string" else F.col(c).cast(types[c]).alias(c)
                                 for c, t in original.dtypes])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_partitioned_write_prunes_by_year(spark, odd):
    back = exports.crimes_partitioned_write(spark, odd)
    original = spark.read.parquet(f"{odd}/crimes.parquet")
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    path = back.inputFiles()[0].rsplit("/OCC_YEAR=", 1)[0]
    one = exports.crimes_of_year(spark, path, 2020)
    assert "PartitionFilters: [isnotnull(OCC_YEAR" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == original.where("OCC_YEAR = 2020").count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_slices_export_round_trip(spark, request, which):
    source = request.getfixturevalue(which)
    back = exports.crash_slices_export(spark, source).toPandas().sort_values("row_key")
    pdf = pd.read_parquet(f"{source}/crashes.parquet").sort_values("crash_id", kind="stable")
    assert list(back["row_key"]) == list(range(len(pdf)))
    for c in exports.ACCIDENT_SLICE + exports.ROAD_SLICE:
        want = [None if pd.isna(v) or v == "" else v for v in pdf[c].tolist()]
        got = [None if pd.isna(v) else v for v in back[c].tolist()]
        assert got == want, c


def test_publish_writes_two_messages_per_row(spark, small):
    out = exports.crash_feed_publish(spark, small).collect()
    pdf = pd.read_parquet(f"{small}/crashes.parquet")
    assert len(out) == 2 * len(pdf)
    acc = [r for r in out if r.topic == "accidents_info"]
    payload = json.loads(acc[0].payload)
    assert list(payload) == exports.ACCIDENT_PAYLOAD
    road = [json.loads(r.payload) for r in out if r.topic == "road_conditions"]
    assert all(list(p) == exports.ROAD_SLICE for p in road)


def test_reports_on_run_table(spark, odd):
    scan = {r.file_path: r for r in run_reports.run_metrics_scan(spark, odd).collect()}
    bodies = pd.read_parquet(f"{odd}/run_reports.parquet")
    readable = 0
    for path, body in zip(bodies.file_path, bodies.body):
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if isinstance(obj, dict):
            readable += 1
            assert scan[path].kind == ("online" if "samples" in obj else "batch")
    assert readable == len(scan)
    latest = run_reports.online_metrics_latest(spark, odd).collect()
    assert len(latest) <= 1
    tiles = run_reports.online_metrics_tiles(spark, odd).collect()
    if latest:
        expected = f"{round(latest[0].accuracy * 100 + 1e-12, 2):.2f}%"
        assert tiles[0].accuracy == expected and tiles[0].samples == str(latest[0].samples)


def test_percent_tiles_round_half_away(spark):
    from quarry.functions.text import percent_text
    df = spark.createDataFrame([(0.71234,), (1.0,), (0.00125,), (None,)], "v double")
    assert [r[0] for r in df.select(percent_text("v")).collect()] == ["71.23%", "100.00%", "0.13%", None]
