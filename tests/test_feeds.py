"""Message-log jobs checked against straightforward sequential models of the same rules."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import features, logistic
from quarry.plans import feeds

SOURCES = ["small", "odd"]


def _sequential_pairs(messages, ttl_us=60_000_000):
    """Apply the pairing rules message by message, per key."""
    by_key = {}
    for m in messages:
        by_key.setdefault(m["key_text"], []).append(m)
    pairs, fate = [], {}
    for key, msgs in by_key.items():
        msgs.sort(key=lambda m: (m["ts"], m["topic"], m["partition"], m["offset"]))
        pending = None
        for m in msgs:
            if pending is not None and m["us"] - pending["us"] > ttl_us:
                fate[pending["id"]] = "expired"
                pending = None
            if pending is None:
                pending = m
            elif pending["side"] == m["side"]:
                fate[pending["id"]] = "replaced"
                pending = m
            else:
                acc, road = (m, pending) if m["side"] == "accident" else (pending, m)
                pairs.append((key, acc["partition"], acc["offset"], road["partition"], road["offset"]))
                fate[m["id"]] = fate[pending["id"]] = "paired"
                pending = None
        if pending is not None:
            fate[pending["id"]] = "end"
    return pairs, fate


def _accepted(spark, source):
    rows = (feeds.checked_feed(spark, source).where("reason IS NULL")
            .selectExpr("key_text", "side", "ts", "topic", "partition", "offset", "unix_micros(ts) AS us")
            .collect())
    return [dict(r.asDict(), id=(r.topic, r.partition, r.offset)) for r in rows]


@pytest.mark.parametrize("which", SOURCES)
def test_batch_pair_matches_sequential_rules(spark, request, which):
    source = request.getfixturevalue(which)
    expected, _ = _sequential_pairs(_accepted(spark, source))
    got = [(r.key_text, r.accident_partition, r.accident_offset, r.road_partition, r.road_offset)
           for r in feeds.batch_pair(spark, source).collect()]
    assert sorted(got) == sorted(expected)
    assert len(expected) > 0


@pytest.mark.parametrize("segment", [1, 3600, 86400 * 30])
def test_pairing_does_not_depend_on_segment_size(spark, odd, segment):
    from quarry.operators import pairing
    accepted = feeds.checked_feed(spark, odd).where("reason IS NULL").select(
        "key_text", "side", "ts", "topic", "partition", "offset")
    got = [(r.key_text, r.accident_partition, r.accident_offset, r.road_partition, r.road_offset)
           for r in pairing.pairs(pairing.mark_pairs(accepted, 60, segment_seconds=segment)).collect()]
    expected, _ = _sequential_pairs(_accepted(spark, odd))
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("which", SOURCES)
def test_expired_and_pairs_cover_accepted(spark, request, which):
    source = request.getfixturevalue(which)
    accepted = _accepted(spark, source)
    _, fate = _sequential_pairs(accepted)
    latest = max(m["us"] for m in accepted)
    us = {m["id"]: m["us"] for m in accepted}
    got = {(r.topic, r.partition, r.offset): r.outcome for r in feeds.expired(spark, source).collect()}
    for mid, f in fate.items():
        if f == "paired":
            assert mid not in got
        elif f == "end":
            assert got[mid] == ("open" if latest - us[mid] <= 60_000_000 else "expired")
        else:
            assert got[mid] == f


def test_pairing_known_cases(spark):
    # Made-up arrival logs for the pairing rules (seconds after a base time).
    import datetime as dt

    from quarry.operators import pairing

    base = dt.datetime(2025, 3, 1)
    cases = {
        "a": [("L", 0), ("R", 60)],
        "b": [("L", 0), ("R", 61)],
        "c": [("L", 0), ("L", 50), ("R", 100)],
        "d": [("L", 0), ("R", 10), ("R", 20)],
        "e": [("L", 0), ("R", 10), ("L", 20), ("R", 30)],
        "f": [("L", 0), ("R", 70), ("L", 80)],
    }
    rows = []
    for key, msgs in cases.items():
        for i, (side, sec) in enumerate(msgs):
            rows.append((key, "accident" if side == "L" else "road", base + dt.timedelta(seconds=sec),
                         "t", 0, int(ord(key) * 10 + i)))
    df = spark.createDataFrame(rows, "key_text string, side string, ts timestamp, topic string, "
                                     "partition int, offset bigint")
    got = {}
    for r in pairing.pairs(pairing.mark_pairs(df, 60)).collect():
        got.setdefault(r.key_text, []).append((r.accident_offset % 10, r.road_offset % 10))
    got = {k: sorted(v) for k, v in got.items()}
    assert got == {"a": [(0, 1)], "c": [(1, 2)], "d": [(0, 1)], "e": [(0, 1), (2, 3)], "f": [(2, 1)]}


def _training(spark, source):
    rows = feeds.training_rows(spark, source).orderBy("seq").collect()
    x = np.array([[r[f] for f in feeds.FEATURES] for r in rows], dtype=float)
    y = np.array([r.label for r in rows], dtype=float)
    seq = np.array([r.seq for r in rows])
    return seq, x, y


@pytest.mark.parametrize("which", SOURCES)
def test_sequence_is_dense_and_ordered(spark, request, which):
    source = request.getfixturevalue(which)
    rows = feeds.training_rows(spark, source).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.ts, r.partition, r.offset) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("which", SOURCES)
def test_count_window_and_cumulative_metrics_brute_force(spark, request, which):
    source = request.getfixturevalue(which)
    seq, _, y = _training(spark, source)
    windows = {r.seq: r for r in feeds.count_window(spark, source).collect()}
    pred = np.concatenate([[0], y[:-1]])
    cells = np.zeros(4)
    metrics = {r.seq: r for r in feeds.cumulative_metrics(spark, source).collect()}
    for i in range(1, len(seq) + 1):
        lo = max(1, i - 99)
        wy, wp = y[lo - 1:i], pred[lo - 1:i]
        w = windows[i]
        assert (w.window_start, w.size, w.positives) == (lo, i - lo + 1, int(wy.sum()))
        assert w.both_classes == (0 < wy.sum() < len(wy))
        cells += [((wy == 0) & (wp == 0)).sum(), ((wy == 0) & (wp == 1)).sum(),
                  ((wy == 1) & (wp == 0)).sum(), ((wy == 1) & (wp == 1)).sum()]
        m = metrics[i]
        assert (m.tn, m.fp, m.fn, m.tp) == tuple(int(c) for c in cells)
        assert m.samples == int(cells.sum())
    tn, fp, fn, tp = cells
    precision = np.mean([tn / (tn + fn) if tn + fn else 0.0, tp / (tp + fp) if tp + fp else 0.0])
    assert metrics[len(seq)].precision == pytest.approx(precision)


@pytest.mark.parametrize("which", ["small"])
def test_rolling_refit_brute_force(spark, request, which):
    source = request.getfixturevalue(which)
    seq, x, y = _training(spark, source)
    got = {r.seq: (r.tn, r.fp, r.fn, r.tp) for r in feeds.rolling_refit(spark, source).collect()}
    expected = {}
    for i in range(1, len(seq) + 1):
        lo = max(1, i - 99)
        wx, wy = x[lo - 1:i], y[lo - 1:i]
        if wy.min() == wy.max():
            continue
        theta = logistic.fit_dense(wx, wy)
        p = logistic.predict_dense(theta, wx)
        expected[i] = (int(((wy == 0) & (p == 0)).sum()), int(((wy == 0) & (p == 1)).sum()),
                       int(((wy == 1) & (p == 0)).sum()), int(((wy == 1) & (p == 1)).sum()))
    assert got == expected


def test_newton_reaches_stationary_point():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 20, size=(300, 5)).astype(float)
    y = (x[:, 0] + rng.normal(0, 5, 300) > 10).astype(float)
    theta = logistic.fit_dense(x, y)
    z = x @ theta[:-1] + theta[-1]
    p = 1 / (1 + np.exp(-z))
    grad = np.append(theta[:-1], 0.0) + np.hstack([x, np.ones((300, 1))]).T @ (p - y)
    assert np.max(np.abs(grad)) < 1e-6


@pytest.mark.parametrize("which", ["small"])
def test_table_fit_matches_in_memory_fit(spark, request, which):
    source = request.getfixturevalue(which)
    _, x, y = _training(spark, source)
    got = {r.term: r.coefficient for r in feeds.logistic_fit(spark, source).collect()}
    theta = logistic.fit_dense(x, y)
    for name, coef in zip(feeds.FEATURES + ["intercept"], theta):
        assert got[name] == pytest.approx(coef, abs=1e-6)


@pytest.mark.parametrize("which", SOURCES)
def test_lateness_matches_running_maximum(spark, request, which):
    import pandas as pd

    source = request.getfixturevalue(which)
    raw = pd.read_parquet(f"{source}/crash_feed.parquet").sort_values(["topic", "partition", "offset"])
    got = {(r.topic, r.partition): r for r in feeds.crash_feed_lateness(spark, source).collect()}
    for (topic, part), g in raw.groupby(["topic", "partition"]):
        newest = g["timestamp"].cummax().shift(1)
        late = (newest - g["timestamp"]).dt.total_seconds().clip(lower=0).fillna(0)
        r = got[(topic, part)]
        assert (r.messages, r.late_messages) == (len(g), int((late > 0).sum()))
        assert r.max_late_seconds == pytest.approx(late.max(), abs=1e-6)


def test_running_max_across_buckets(spark):
    from quarry.operators.ordering import running_max_before

    rows = [("a", i, (i * 37) % 101) for i in range(400)] + [("b", i, 500 - i) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = running_max_before(df, ["o"], "v", ["g"], partitions=9).toPandas()
    for g, part in got.groupby("g"):
        part = part.sort_values("o")
        expected = part["v"].cummax().shift(1)
        assert part["max_before"].tolist()[1:] == expected.tolist()[1:]
        assert pd_isna(part["max_before"].tolist()[0])


def pd_isna(v):
    import pandas as pd
    return pd.isna(v)


@pytest.mark.parametrize("which", SOURCES)
def test_pair_gaps_match_sequential_scan(spark, request, which):
    source = request.getfixturevalue(which)
    by_key = {}
    for m in _accepted(spark, source):
        by_key.setdefault(m["key_text"], []).append(m)
    gaps = []
    for msgs in by_key.values():
        msgs.sort(key=lambda m: (m["ts"], m["topic"], m["partition"], m["offset"]))
        gaps += [(b["us"] - a["us"]) / 1e6 for a, b in zip(msgs, msgs[1:]) if a["side"] != b["side"]]
    rows = feeds.crash_feed_pair_gaps(spark, source).orderBy("gap_class").collect()
    bounds = feeds.GAP_BOUNDS + [float("inf")]
    lows = [float("-inf")] + feeds.GAP_BOUNDS
    assert [r.gaps for r in rows] == [sum(lo < g <= hi for g in gaps) for lo, hi in zip(lows, bounds)]
    assert rows[-1].cumulative_share == pytest.approx(1.0)


def test_reconciliation_adds_up_to_the_log(spark, small):
    found = feeds.crash_feed_reconcile(spark, small).collect()
    assert len(found) == spark.read.parquet(f"{small}/crashes.parquet").select("crash_id").distinct().count()
    keys = {str(r["crash_id"]) for r in found}
    known = [r["key_text"] for r in feeds.message_text(feeds.crash_feed(spark, small)).collect() if r["key_text"] in keys]
    assert sum(r["accident_messages"] + r["road_messages"] for r in found) == len(known)
    pairs = [r for r in feeds.batch_pair(spark, small).collect() if r["key_text"] in keys]
    assert sum(r["pairs"] for r in found) == len(pairs)
    for r in found:
        assert (r["outcome"] == "paired") == (r["pairs"] > 0)
        assert (r["outcome"] == "not_sent") == (r["accident_messages"] + r["road_messages"] == 0)


def test_crash_classifier_scores_unseen_crashes(spark, data_root):
    r = feeds.crash_classify(spark, f"{data_root}/sf0.01").first()
    assert r["cases"] == r["cases_train"] + r["cases_test"] and 0.1 < r["cases_test"] / r["cases"] < 0.3
    assert all(0 <= r[c] <= 1 for c in ("accuracy", "precision", "recall", "f1", "majority_accuracy"))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_next_message_accuracy_equals_a_plain_loop(spark, request, which):
    from quarry.operators.logistic import fit_dense

    source = request.getfixturevalue(which)
    rows = sorted(feeds.training_rows(spark, source).collect(), key=lambda r: r["seq"])
    content = {(r["partition"], r["offset"]): (r["key"], r["value"]) for r in feeds.feature_feed(spark, source).collect()}
    x, y, seen, days = np.array([[r[f] for f in feeds.FEATURES] for r in rows], float), np.array([r["label"] for r in rows], float), set(), {}
    for i, r in enumerate(rows):
        window, message = slice(max(0, i - 100), i), content[r["partition"], r["offset"]]
        if i and 0 < y[window].mean() < 1 and message not in seen:
            theta = fit_dense(x[window], y[window])
            guess, majority = int(x[i] @ theta[:-1] + theta[-1] > 0), int(y[window].mean() > 0.5)
            day = days.setdefault(r["ts"].date(), [0] * 6)
            day[int(2 * y[i] + guess)] += 1
            day[4] += guess == y[i]
            day[5] += majority == y[i]
        seen.add(message)
    got = {r["day"]: r for r in feeds.next_message_accuracy(spark, source).collect()}
    assert set(got) == set(days)
    for day, (*cells, right, majority) in days.items():
        assert [got[day][c] for c in ("tn", "fp", "fn", "tp")] == cells
        assert got[day]["accuracy"] == pytest.approx(right / sum(cells)) and got[day]["majority_accuracy"] == pytest.approx(majority / sum(cells))


def test_known_values_keep_their_codes(spark):
    known = spark.createDataFrame([("weather", "RAIN", 0), ("weather", "SNOW", 1)], "column_name string, value string, code int")
    seen = spark.createDataFrame([("weather", "FOG", "2024-01-03"), ("weather", "\U0001F32A", "2024-01-02"), ("weather", "\uFF21", "2024-01-02"),
                                  ("weather", "SNOW", "2024-01-01"), ("road", "WET", "2024-01-09")], "column_name string, value string, since string")
    found = {(r.column_name, r.value): r.code for r in features.new_vocabulary_entries(known, seen).collect()}
    assert found == {("weather", "\uFF21"): 2, ("weather", "\U0001F32A"): 3, ("weather", "FOG"): 4, ("road", "WET"): 0}


@pytest.mark.parametrize("which", SOURCES)
def test_vocabulary_grows_day_by_day(spark, request, tmp_path, which):
    source = request.getfixturevalue(which)
    first, folder = feeds.vocabulary_table(spark, source), f"{tmp_path}/grown"
    found = {(r.column_name, r.value): r for r in feeds.grow_vocabulary(first, feeds.crash_feed(spark, source), folder).collect()}
    codes = {(r.column_name, r.value): r.code for r in first.collect()}

    # The same rules message by message.
    known, since, messages = {k: c for k, c in codes.items() if k[0] != "crash_type"}, {}, {}
    rows = feeds.checked_feed(spark, source).where("reason IS NULL OR reason = 'unknown_value'").withColumn("day", feeds.utc_day("ts")).collect()
    usable = []
    for r in rows:
        fields = feeds.ACCIDENT_TEXT if r.side == "accident" else feeds.ROAD_FIELDS
        if all(r[f] is not None for f in fields) and (not r["__label_present"] or r.crash_type in feeds.LABEL_ORDER):
            usable.append((r.day, [(f, r[f]) for f in fields]))
    for day in sorted({d for d, _ in usable}):
        held = [pair for d, pairs in usable if d == day for pair in pairs]
        for column, value in sorted(set(held) - set(known)):
            known[column, value] = sum(c == column for c, _ in known)
            since[column, value] = day
        for pair in held:
            messages[pair] = messages.get(pair, 0) + 1
    assert {k: (r.code, r.since, r.messages) for k, r in found.items()} == {k: (c, since.get(k), messages.get(k, 0)) for k, c in known.items()}

    stored = spark.read.parquet(f"{folder}/vocabulary")
    assert feeds.vocabulary_on(stored).count() == len(known) - len(since)
    for day in sorted(set(since.values()))[:2]:
        assert feeds.vocabulary_on(stored, day).count() == len(known) - sum(d > day for d in since.values())
    encoded = spark.read.parquet(f"{folder}/messages")
    assert encoded.count() == len(usable)
    assert encoded.where("side = 'road' AND road_defect IS NULL OR side = 'accident' AND first_crash_type IS NULL").count() == 0
