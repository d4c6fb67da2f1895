"""Profiles and association statistics: known answers and brute force on the crash table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import association, profile
from quarry.plans import crashes as C


def test_quartiles_and_std_known_answer(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    r = profile.numeric_summary(df, ["v"]).first()
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25)
    assert r.std == pytest.approx(1.290994, abs=1e-6)


def test_summary_of_empty_and_single_columns(spark):
    df = spark.createDataFrame([(None, 5.0), (float("nan"), None)], "a double, b double")
    rows = {r.column_name: r for r in profile.numeric_summary(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"].mean is None and rows["a"].p50 is None
    assert rows["b"]["count"] == 1 and rows["b"].std is None and rows["b"].p25 == 5.0


def test_histogram_known_answer(spark):
    df = spark.createDataFrame([(h,) for h in range(24)], "h int")
    counts = [r["count"] for r in profile.histogram(df, ["h"], 10).orderBy("bin").collect()]
    assert counts == [3, 2, 2, 3, 2, 2, 3, 2, 2, 3]


def test_histogram_constant_column_spans_half_unit(spark):
    df = spark.createDataFrame([(7,), (7,)], "h int")
    rows = profile.histogram(df, ["h"], 10).orderBy("bin").collect()
    assert rows[0].lower == 6.5 and rows[-1].upper == 7.5
    assert sum(r["count"] for r in rows) == 2


def test_chi_square_and_cramers_v_known_answer(spark):
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 30 + [("b", "y")] * 15
    df = spark.createDataFrame(rows, "c string, label string")
    chi = association.chi_square(association.contingency_cells(df, ["c"], "label"), ["c"])
    r = association.cramers_v(chi).first()
    assert r.chi2 == pytest.approx(6.752232, abs=1e-6)
    assert r.cramers_v == pytest.approx(0.300050, abs=1e-6)


def test_chi_square_without_correction_beyond_two_by_two(spark):
    rng = np.random.default_rng(1)
    xs = rng.choice(list("abc"), 300)
    ys = np.where(rng.random(300) < 0.5, "x", "y")
    df = spark.createDataFrame(list(zip(xs.tolist(), ys.tolist())), "c string, label string")
    r = association.cramers_v(association.chi_square(association.contingency_cells(df, ["c"], "label"), ["c"])).first()
    table = pd.crosstab(xs, ys).to_numpy().astype(float)
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    chi2 = ((table - expected) ** 2 / expected).sum()
    assert r.chi2 == pytest.approx(chi2, rel=1e-12)
    assert r.cramers_v == pytest.approx(np.sqrt(chi2 / 300 / 1), rel=1e-12)


def test_single_level_gives_null_v(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y")], "c string, label string")
    r = association.cramers_v(association.chi_square(association.contingency_cells(df, ["c"], "label"), ["c"])).first()
    assert r.chi2 == 0.0 and r.cramers_v is None


def test_rank_correlations_known_answer(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2)], "x int, y int")
    rho = {(r.x, r.y): r.rho for r in association.spearman(df, ["x", "y"]).collect()}
    tau = {(r.x, r.y): r.tau for r in association.kendall_tau_b(df, ["x", "y"]).collect()}
    assert rho[("x", "y")] == pytest.approx(0.707107, abs=1e-6) == rho[("y", "x")]
    assert tau[("x", "y")] == pytest.approx(0.670820, abs=1e-6)
    assert rho[("x", "x")] == pytest.approx(1.0) and tau[("y", "y")] == pytest.approx(1.0)


def _codes(pdf):
    codes = {}
    for v in pdf.sort_values("crash_id")["crash_type"]:
        if v is not None and v not in codes:
            codes[v] = len(codes)
    return pdf["crash_type"].map(lambda v: codes.get(v, -1) if v is not None else -1)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rank_matrices_brute_force(spark, request, which):
    source = request.getfixturevalue(which)
    pdf = pd.read_parquet(f"{source}/crashes.parquet")
    pdf["label"] = _codes(pdf)
    sp = {(r.x, r.y): r.rho for r in C.spearman_matrix(spark, source).collect()}
    assert len(sp) == 64
    for x in C.SPEARMAN_COLUMNS + ["label"]:
        for y in C.SPEARMAN_COLUMNS + ["label"]:
            m = pdf[x].notna() & pdf[y].notna()
            a = pdf.loc[m, x].astype(float).rank().to_numpy()
            b = pdf.loc[m, y].astype(float).rank().to_numpy()
            expected = None if a.std() == 0 or b.std() == 0 else float(np.corrcoef(a, b)[0, 1])
            assert (sp[(x, y)] is None) == (expected is None)
            if expected is not None:
                assert sp[(x, y)] == pytest.approx(expected, abs=1e-9)
    kd = {(r.x, r.y): r.tau for r in C.kendall_matrix(spark, source).collect()}
    for x in C.KENDALL_COLUMNS + ["label"]:
        for y in C.KENDALL_COLUMNS + ["label"]:
            a, b = pdf[x].to_numpy(float), pdf[y].to_numpy(float)
            dx, dy = np.sign(a[:, None] - a[None, :]), np.sign(b[:, None] - b[None, :])
            n = len(a)
            n0 = n * (n - 1) / 2
            tx, ty = ((dx == 0).sum() - n) / 2, ((dy == 0).sum() - n) / 2
            expected = (dx * dy).sum() / 2 / np.sqrt((n0 - tx) * (n0 - ty))
            assert kd[(x, y)] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_summaries_against_pandas(spark, request, which):
    source = request.getfixturevalue(which)
    pdf = pd.read_parquet(f"{source}/crashes.parquet")
    got = {r.column_name: r for r in C.numeric_summary(spark, source).collect()}
    for c in C.NUMERIC_COLUMNS:
        v = pdf[c].dropna().to_numpy(float)
        q = np.quantile(v, [0.25, 0.5, 0.75])
        r = got[c]
        assert r["count"] == len(v)
        assert (r.mean, r["min"], r.p25, r.p50, r.p75, r["max"]) == pytest.approx(
            (v.mean(), v.min(), *q, v.max()))
    cats = {r.column_name: r for r in C.categorical_summary(spark, source).collect()}
    for c in C.TEXT_COLUMNS:
        counts = pdf[c].dropna().value_counts()
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert (cats[c]["count"], cats[c].unique, cats[c].top, cats[c].freq) == (
            counts.sum(), len(counts), top[0], top[1])
    prof = {r.column_name: r for r in C.column_profile(spark, source).collect()}
    for i, c in enumerate(pdf.columns):
        assert prof[c].position == i + 1
        assert prof[c].non_null == int(pdf[c].notna().sum())


def test_columns_without_values_keep_their_rows(spark):
    df = spark.createDataFrame([(1.0, None, "a"), (2.0, None, "b"), (3.0, None, "a")], "x double, empty double, label string")
    bins = profile.histogram(df, ["x", "empty"]).where("column_name = 'empty'").collect()
    assert len(bins) == 10 and all(b["count"] == 0 and b["lower"] is None for b in bins)
    rho = {(r["x"], r["y"]): (r["n"], r["rho"]) for r in association.spearman(df, ["x", "empty"]).collect()}
    assert len(rho) == 4 and rho["x", "empty"] == rho["empty", "x"] == (0, None)
    tau = {(r["x"], r["y"]): r["tau"] for r in association.kendall_tau_b(df, ["x", "empty"]).collect()}
    assert len(tau) == 4 and tau["x", "empty"] is None and tau["x", "x"] == 1
    cells = association.contingency_cells(df, ["x", "empty"], "label")
    chi = {r["column_name"]: r for r in association.cramers_v(association.chi_square(cells, ["x", "empty"])).collect()}
    assert chi["empty"]["n"] == chi["empty"]["levels"] == 0 and chi["empty"]["cramers_v"] is None


def plain_tau(a, b):
    """Kendall's tau-b from all pairs of rows, and None where a side is constant."""
    n = len(a)
    dx, dy = np.sign(a[:, None] - a[None, :]), np.sign(b[:, None] - b[None, :])
    free = [(d != 0).sum() / 2 for d in (dx, dy)]
    return (dx * dy).sum() / 2 / np.sqrt(free[0] * free[1]) if n and all(free) else None


def test_kendall_of_many_values_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(association, "KENDALL_CELLS", 0)
    draw = np.random.default_rng(3)
    x = draw.normal(size=900)
    table = pd.DataFrame({"x": x, "y": x + draw.normal(size=900), "few": draw.integers(0, 4, 900), "hot": np.where(draw.random(900) < 0.4, 0, x.round(1)), "one": 1})
    got = {(r.x, r.y): r.tau for r in association.kendall_tau_b(spark.createDataFrame(table), list(table)).collect()}
    for a in table:
        for b in table:
            expected = plain_tau(table[a].to_numpy(float), table[b].to_numpy(float))
            assert got[a, b] == (None if expected is None else pytest.approx(expected, abs=1e-12)), (a, b)


def test_discordant_pairs_are_counted_where_their_ranges_are_stored(spark):
    """Only the ranges' sizes are moved; values and groups may be null, and a null is the smallest value."""
    draw = np.random.default_rng(5)
    rows = [(g, None if x == 0 else int(x), None if y < 3 else int(y) - 50, int(n)) for g in ("a", "b", None) for x, y, n in
            {(x, y): (x, y, n) for x, y, n in zip(draw.integers(0, 40, 300), draw.integers(0, 90, 300), draw.integers(1, 4, 300))}.values()]
    cells = spark.createDataFrame(rows, "g string, x long, y long, n long").groupBy("g", "x", "y").agg(F.sum("n").alias("n"))
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")  # several ranges, although the table is small
    try:
        found = association.discordant_pairs(cells, ["g"])
        exchanges = found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(")
        got = {r["g"]: r["discordant"] for r in found.collect()}
    finally:
        spark.conf.set(merge, before)
    assert exchanges == 3  # sizes per pair of ranges, then per group, and the sum of all
    low = lambda v: -1000 if v is None else v
    at = {g: np.array([(low(x), low(y), n) for h, x, y, n in (tuple(r) for r in cells.collect()) if h == g]) for g in ("a", "b", None)}
    for g, c in at.items():
        crossed = (c[:, None, 0] < c[None, :, 0]) & (c[:, None, 1] > c[None, :, 1])
        assert got[g] == (crossed * c[:, None, 2] * c[None, :, 2]).sum()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_delay_trend(spark, request, which):
    from quarry.plans import crime

    source = request.getfixturevalue(which)
    rows = pd.read_parquet(f"{source}/crimes.parquet").dropna(subset=["OCC_DATE"])
    got = {r[0]: r for r in crime.report_delay_trend(spark, source).collect()}
    assert set(got) == set(rows["MCI_CATEGORY"])
    for category, part in rows.groupby("MCI_CATEGORY"):
        delay = (part["REPORT_DATE"] - part["OCC_DATE"]).to_numpy("timedelta64[us]").astype(np.int64)
        trend = plain_tau(part["REPORT_DATE"].to_numpy("datetime64[us]").astype(np.int64), delay)
        assert got[category]["crimes"] == len(part) and got[category]["median_hours"] == pytest.approx(np.median(delay) / 3.6e9, abs=1e-9)
        assert got[category]["trend"] == (None if trend is None else pytest.approx(trend, abs=1e-12))
