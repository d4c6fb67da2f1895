"""Small cases with answers worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from quarry.operators import association, features, windows
from quarry.operators.ordering import running_sums


def test_rolling_windows_count_every_in_sample_prediction(spark):
    # 150 rows with alternating labels: the first window has one class and is skipped,
    # every later window i adds min(i, 100) predictions: 4,949 + 50 * 100 = 10,049.
    rows = [(i, i % 2, float(i % 2) + 0.1 * (i % 7)) for i in range(1, 151)]
    df = spark.createDataFrame(rows, "seq long, label int, f double")
    fits = windows.rolling_refit(df, ["f"], size=100, block=37)
    summed = running_sums(fits, ["seq"], windows.CELLS)
    last = windows.metrics_from_totals(summed.select("seq", *[F.col(c + "_cum").alias(c) for c in windows.CELLS])) \
        .orderBy(F.desc("seq")).first()
    assert fits.count() == 149
    assert last.samples == 10049 and last.seq == 150


def test_sorted_vocabulary_codes(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "v string")
    codes = {r.value: r.code for r in features.sorted_vocabulary(df, ["v"]).collect()}
    assert codes == {"a": 0, "b": 1, "c": 2}


def test_first_appearance_codes(spark):
    df = spark.createDataFrame([(1, "c"), (2, "a"), (3, "c"), (4, "b"), (5, None)], "id int, v string")
    codes = {r.v: r.code for r in association.factorize(df, "v", "id").collect()}
    assert codes == {"c": 0, "a": 1, "b": 2, None: -1}


def test_frequency_one_hot_of_unseen_and_null(spark):
    fit = spark.createDataFrame([("b",), ("b",), ("c",), ("a",)], "v string")
    model = Pipeline(stages=features.one_hot_stages(["v"])).fit(fit)
    probe = spark.createDataFrame([(1, "a"), (2, "z"), (3, None)], "id int, v string")
    out = model.transform(probe).select("id", "v__idx", features.as_array("v_vec").alias("vec")).orderBy("id")
    rows = out.collect()
    assert [r.v__idx for r in rows] == [1.0, 3.0, 3.0]
    assert [r.vec for r in rows] == [[0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


@pytest.mark.parametrize("scale,expected", [
    ("unit_variance", [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]),
    ("standardize", [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]),
])
def test_scalers_known_answers(spark, scale, expected):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "id int, a double, b double")
    stages = features.feature_stages([], ["a", "b"], output="x", scale=scale)[2:]
    out = Pipeline(stages=stages).fit(df).transform(df).select("id", features.as_array("x").alias("x"))
    got = [r.x for r in out.orderBy("id").collect()]
    assert np.allclose(got, expected)


def test_crash_dates_ignore_the_session_time_zone(spark):
    import datetime as dt

    from quarry.functions.text import parse_local_timestamp

    values = ["09/08/2017 05:17:33 PM", "12/01/2017 12:05:00 AM", "12/01/2017 12:05:00 pm",
              "03/12/2017 02:30:00 AM", " 2016-03-15T00:33:00.123 ", "2017-01-28 23:12:00",
              "2017-02-30 10:00:00", "13/01/2017 01:00:00 PM", "unknown", "", None, "2017-01-28 23:12:00x"]
    expected = [dt.datetime(2017, 9, 8, 17, 17, 33), dt.datetime(2017, 12, 1, 0, 5),
                dt.datetime(2017, 12, 1, 12, 5), dt.datetime(2017, 3, 12, 2, 30),
                dt.datetime(2016, 3, 15, 0, 33, 0, 123000), dt.datetime(2017, 1, 28, 23, 12),
                None, None, None, None, None, None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 2017-03-12 02:30 does not exist on a Chicago wall clock; the parsed value must not move.
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        got = [r[0] for r in df.select(parse_local_timestamp("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == expected
