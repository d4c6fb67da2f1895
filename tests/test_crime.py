"""Crime jobs: lenient casts, seeded split, encodings, classifier invariants and metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import text_to_int
from quarry.plans import crime


def test_text_to_int_known_answers(spark):
    values = ["12", "12.0", "12.7", "None", "x", None, " 7", "", "-3.9", "99999999999", "1e2"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text_to_int("s")).collect()]
    assert got == [12, 12, 12, None, None, None, 7, None, -3, None, None]


def test_split_is_repeatable_and_partition_independent(spark, small):
    a = crime.train_test_split(spark, small)
    b = crime.seeded_split(crime.clean(spark, small).repartition(7).orderBy(F.rand(3)), "OBJECTID", 0.2, 42)
    assert sorted(a.collect()) == sorted(b.select("OBJECTID", "split").collect())
    other = {r.OBJECTID: r.split for r in crime.train_test_split(spark, small, seed=7).collect()}
    assert other != {r.OBJECTID: r.split for r in a.collect()}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_split_share_within_bounds(spark, data_root, scale):
    rows = crime.seeded_split(crime.clean(spark, f"{data_root}/{scale}"), "OBJECTID", 0.2, 42)
    n = rows.count()
    share = rows.where("split = 'test'").count() / n
    assert abs(share - 0.2) <= 4 * np.sqrt(0.16 / n)
    per = rows.groupBy("MCI_CATEGORY").agg(F.count(F.lit(1)).alias("n"),
                                             F.avg((F.col("split") == "test").cast("double")).alias("s"))
    for r in per.collect():
        if r.n >= 1000:
            assert abs(r.s - 0.2) <= 4 * np.sqrt(0.16 / r.n)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_frequency_index_matches_pandas(spark, request, which):
    source = request.getfixturevalue(which)
    clean = crime.clean(spark, source).toPandas()
    got = {(r.column_name, r.value): (r["count"], r.idx) for r in crime.frequency_index(spark, source).collect()}
    for c in crime.INDEXED_COLUMNS:
        counts = sorted(clean[c].dropna().value_counts().items(), key=lambda kv: (-kv[1], kv[0]))
        for i, (v, n) in enumerate(counts):
            assert got[(c, v)] == (n, i)


def test_one_hot_assemble_and_scale_shapes(spark, small):
    idx = crime.frequency_index(spark, small).groupBy("column_name").count().collect()
    k = {r.column_name: r["count"] for r in idx}
    hot = crime.one_hot(spark, small).collect()
    for r in hot:
        assert len(r.division_vec) == k["DIVISION"] and len(r.hood_vec) == k["HOOD_158"]
        assert sum(r.division_vec) in (0.0, 1.0)
    width = k["DIVISION"] + k["PREMISES_TYPE"] + k["HOOD_158"] + 2
    assembled = {r.OBJECTID: r.features for r in crime.assemble(spark, small).collect()}
    scaled = {r.OBJECTID: r.scaled for r in crime.scale_unit_variance(spark, small).collect()}
    matrix = np.array([assembled[i] for i in sorted(assembled)])
    std = matrix.std(axis=0, ddof=1)
    expected = np.where(std > 0, matrix / np.where(std > 0, std, 1), 0.0)
    assert matrix.shape[1] == width
    assert np.allclose(np.array([scaled[i] for i in sorted(scaled)]), expected)


def test_rule_evaluation_brute_force(spark, odd):
    pdf = pd.read_parquet(f"{odd}/crimes.parquet").dropna(subset=["PREMISES_TYPE", "MCI_CATEGORY"])
    best = {}
    for p, g in pdf.groupby("PREMISES_TYPE"):
        counts = sorted(g["MCI_CATEGORY"].value_counts().items(), key=lambda kv: (-kv[1], kv[0]))
        best[p] = counts[0][0]
    pred = pdf["PREMISES_TYPE"].map(best)
    r = crime.rule_evaluation(spark, odd).first()
    assert r.rows == len(pdf)
    assert r.accuracy == pytest.approx((pred == pdf["MCI_CATEGORY"]).mean())


def test_classifier_beats_majority_and_reloads(spark, data_root):
    source = f"{data_root}/sf0.01"
    r = crime.classify(spark, source).first()
    assert r.rows_train + r.rows_test == r.rows_clean <= r.rows_read
    rows = crime.seeded_split(crime.clean(spark, source), "OBJECTID", 0.2, 42).where("split = 'test'")
    majority = rows.groupBy("MCI_CATEGORY").count().agg(F.max("count")).first()[0] / rows.count()
    assert r.accuracy > majority
    scored = crime.batch_score(spark, source)
    labels = set(crime.label_index(spark, source).toPandas()["MCI_CATEGORY"])
    probs = scored.collect()
    assert len(probs) == r.rows_clean
    assert all(p.prediction in labels and 0 <= p.probability <= 1 for p in probs)
    again = {p.OBJECTID: p.prediction for p in crime.batch_score(spark, source).collect()}
    assert again == {p.OBJECTID: p.prediction for p in probs}


def test_distinct_estimate_within_ten_percent(spark, odd):
    pdf = pd.read_parquet(f"{odd}/crimes.parquet").dropna(subset=["DIVISION"])
    exact = pdf.groupby("DIVISION")["EVENT_UNIQUE_ID"].nunique()
    for r in crime.event_distinct_approx(spark, odd).collect():
        assert abs(r.events - exact[r.DIVISION]) <= 0.1 * exact[r.DIVISION]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_yearly_profile_keeps_its_error_bounds(spark, data_root, scale):
    rows = pd.read_parquet(f"{data_root}/{scale}/crimes.parquet")
    got = {(r["report_year"], r["column_name"]): r for r in crime.profile_by_year(spark, f"{data_root}/{scale}").collect()}
    years = rows["REPORT_DATE"].dt.year
    assert set(got) == {(y, c) for y in years.unique() for c in rows.columns}
    for (year, name), r in got.items():
        values = rows.loc[years == year, name].dropna()
        n = len(values)
        assert r["rows"] == (years == year).sum() and r["non_null"] == n and abs(r["distinct_values"] - values.nunique()) <= 0.1 * values.nunique()
        if n and values.dtype == object:
            counts = values.value_counts()
            assert counts[r["top_value"]] >= counts.iloc[0] - 0.01 * n and r["p50"] is None
        if n and values.dtype.kind in "if":
            for name_p, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
                assert (values < r[name_p]).sum() <= (p + 0.01) * n and (values <= r[name_p]).sum() >= (p - 0.01) * n and r["top_value"] is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_readers_of_a_place_or_a_year_skip_files(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    rows = pd.read_parquet(f"{source}/crimes.parquet")
    got = crime.place_year_files(spark, source).toPandas()
    for name in crime.PLACE_AND_YEAR:
        mine = got[got["column_name"] == name]
        counts = rows[name].map(lambda v: None if pd.isna(v) else str(int(v)) if name == "OCC_YEAR" else v).value_counts(dropna=False)
        assert {None if pd.isna(v) else v: n for v, n in zip(mine["value"], mine["rows"])} == {None if pd.isna(v) else v: n for v, n in counts.items()}
        assert mine["table_files"].min() == mine["table_files"].max() >= 16 and mine["files"].min() >= 1
        assert (mine["files"] / mine["table_files"] * mine["rows"]).sum() / len(rows) <= 0.5


def test_runs_are_read_back_from_their_files(spark, data_root):
    got = crime.classify_runs(spark, f"{data_root}/sf0.001", runs=2).collect()
    assert sorted((r["configuration"], r["run"]) for r in got) == [("opt", 1), ("opt", 2), ("raw", 1), ("raw", 2)]
    assert all(r["time"] > 0 and r["memory_used"] > 0 and len(r["jobs"]) == len(set(r["jobs"])) > 0 for r in got)
    assert max(r["accuracy"] for r in got) - min(r["accuracy"] for r in got) <= 0.005


def test_a_category_that_only_test_rows_have_is_missed(spark, data_root, tmp_path):
    rows = pd.read_parquet(f"{data_root}/sf0.001/crimes.parquet")
    spark.createDataFrame([(int(k),) for k in rows["OBJECTID"]], "OBJECTID long").createOrReplaceTempView("ids")
    split = crime.seeded_split(spark.table("ids"), "OBJECTID", crime.TEST_FRACTION, crime.SPLIT_SEED)
    test = {r["OBJECTID"] for r in split.where("split = 'test'").collect()}
    rows.loc[rows["OBJECTID"].isin(sorted(test)[:20]), "MCI_CATEGORY"] = "Made up for this test"
    rows.astype({"REPORT_DATE": "datetime64[us]", "OCC_DATE": "datetime64[us]"}).to_parquet(tmp_path / "crimes.parquet")
    assert 0 < crime.classify(spark, str(tmp_path)).first()["accuracy"] < 1


def test_next_year_is_predicted_from_earlier_years(spark, small):
    found = {r.report_year: r for r in crime.classify_next_year(spark, small).collect()}
    rows = crime.clean_rows(crime.crimes(spark, small), "REPORT_DATE").toPandas()
    years = rows["REPORT_DATE"].dt.year
    assert sorted(found) == sorted(set(years))[1:]
    for year, r in found.items():
        train, test = rows[years < year], rows[years == year]
        counts = train["MCI_CATEGORY"].value_counts()
        majority = min(counts.index, key=lambda c: (-counts[c], c))
        assert (r.rows_train, r.rows_test) == (len(train), len(test))
        assert r.majority_accuracy == pytest.approx((test["MCI_CATEGORY"] == majority).mean())
        assert 0 <= r.accuracy <= 1 and 0 <= r.weighted_f1 <= 1


def test_next_year_with_one_known_category_and_an_unseen_one(spark, small, tmp_path):
    # Made-up categories: 2014 has one, 2015 has it three times in four.
    rows = crime.crimes(spark, small).where("OCC_DAY = '1' OR OCC_DAY = '2'").limit(8).drop("MCI_CATEGORY", "REPORT_DATE", "OCC_DAY", "OCC_HOUR", "OBJECTID").toPandas()
    rows["OBJECTID"] = range(len(rows))
    rows["OCC_DAY"], rows["OCC_HOUR"] = "3", "4"
    rows["MCI_CATEGORY"] = ["Assault"] * 7 + ["Robbery"]
    rows["REPORT_DATE"] = pd.to_datetime(["2014-12-31 23:59:59"] * 4 + ["2015-01-01 00:00:00"] * 4)
    rows.to_parquet(tmp_path / "crimes.parquet", coerce_timestamps="us")
    (r,) = crime.classify_next_year(spark, str(tmp_path)).collect()
    assert (r.report_year, r.rows_train, r.rows_test, r.accuracy, r.majority_accuracy) == (2015, 4, 4, 0.75, 0.75)
    assert r.weighted_f1 == pytest.approx(0.75 * 6 / 7)


def test_classifier_cleans_each_row_once(spark, small):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noticed(day):
        read.add(1)
        return day

    table = crime.crimes(spark, small)
    _, counts, record = crime._train_and_test(spark, lambda: table.withColumn("OCC_DAY", noticed("OCC_DAY")))
    assert read.value == counts["rows_read"] == table.count()
    assert counts["rows_train"] + counts["rows_test"] == counts["rows_clean"] == crime.clean(spark, small).count()
    assert 0 < record["accuracy"] <= 1
