"""Global sequence numbers and running sums across many range buckets."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from quarry.operators.ordering import running_sums, sequence_numbers


def _rows(n=700, seed=5):
    rng = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    # Made-up events: many equal timestamps, so ties must be ordered by the later keys.
    return [(base + dt.timedelta(seconds=rng.randrange(0, 200)), rng.randrange(3), i, rng.randrange(5))
            for i in range(n)]


def test_sequence_numbers_match_sorting_with_many_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "ts timestamp, partition int, offset long, v int").repartition(6)
    got = sequence_numbers(df, ["ts", "partition", "offset"], "seq", start=11, partitions=18).toPandas()
    expected = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    by_offset = dict(zip(got["offset"], got["seq"]))
    assert [by_offset[r[2]] for r in expected] == list(range(11, 11 + len(rows)))


def test_running_sums_with_many_buckets(spark):
    rows = [(i, (i * 7) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, v long").repartition(5)
    got = running_sums(df, ["seq"], ["v"], partitions=17).toPandas().sort_values("seq")
    assert got["v_cum"].tolist() == pd.Series([r[1] for r in rows]).cumsum().tolist()


def test_grouped_running_sums_with_uneven_groups(spark):
    rng = random.Random(2)
    rows = [("big", rng.random(), 1) for _ in range(900)] + [("small", rng.random(), 2) for _ in range(30)]
    df = spark.createDataFrame(rows, "g string, x double, n long")
    got = running_sums(df, ["x"], ["n"], partitions=19, group_cols=["g"]).toPandas()
    for g, part in got.groupby("g"):
        part = part.sort_values("x")
        assert part["n_cum"].tolist() == part["n"].cumsum().tolist()


def test_text_order_and_frequency_ranks_with_many_buckets(spark):
    from pyspark.sql import functions as F

    from quarry.operators.profile import frequency_ranks

    rng = random.Random(3)
    # Made-up words over a small alphabet with a multi-byte letter, so prefixes and counts repeat.
    words = ["".join(rng.choice("ABCé ") for _ in range(rng.randint(0, 9))) for _ in range(2000)]
    df = spark.createDataFrame([("c", w) for w in words] + [("d", w[:2]) for w in words],
                               "column_name string, value string")
    counted = df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    ordered = running_sums(counted.withColumn("one", F.lit(1)), ["value"], ["one"], partitions=53,
                           group_cols=["column_name"]).toPandas()
    for _, part in ordered.groupby("column_name"):
        position = {v: i + 1 for i, v in enumerate(sorted(part["value"], key=lambda v: v.encode()))}
        assert all(position[v] == c for v, c in zip(part["value"], part["one_cum"]))
    ranks = frequency_ranks(counted).toPandas()
    for _, part in ranks.groupby("column_name"):
        expected = sorted(zip(part["value"], part["count"]), key=lambda t: (-t[1], t[0].encode()))
        want = {v: i + 1 for i, (v, _) in enumerate(expected)}
        assert all(want[v] == r for v, r in zip(part["value"], part["rank"]))
