"""Streams equal batch: same rows whatever the micro-batch boundaries, and across a restart."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.plans import feeds
from quarry.sources.topics import read_log
from quarry.streaming import jobs


def arrival_order(table):
    """Rows in the order a broker delivers them: each partition in offset order, partitions
    interleaved by time (a late row arrives right after the row it follows)."""
    df = table.to_pandas()
    df = df.sort_values(["partition", "offset"])
    df["__arrival"] = df.groupby("partition")["timestamp"].cummax()
    df = df.sort_values(["__arrival", "partition", "offset"]).drop(columns="__arrival")
    return pa.Table.from_pandas(df, schema=table.schema, preserve_index=False)


def _write_parts(table, name: str, parts: int, folder: str, upto: int | None = None) -> None:
    """Write ``parts`` consecutive slices as files whose modification times increase, as when a log grows."""
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _split_log(source: str, name: str, parts: int, folder: str, upto: int | None = None) -> None:
    """Copy a log table as ``parts`` files in arrival order (the way a log grows), plus the crash table."""
    table = arrival_order(pq.read_table(os.path.join(source, f"{name}.parquet")))
    _write_parts(table, name, parts, folder, upto)
    pq.write_table(pq.read_table(os.path.join(source, "crashes.parquet")), os.path.join(folder, "crashes.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def split_small(small):
    folder = tempfile.mkdtemp(prefix="quarry-log-")
    _split_log(small, "crash_feed", 5, folder)
    return folder


def test_subscribe_delivers_every_message_once(spark, split_small, small):
    out = jobs.topic_subscribe_into(spark, split_small, tempfile.mkdtemp(prefix="quarry-run-"), 1)
    expected = feeds.message_text(feeds.crash_feed(spark, small))
    cols = ["topic", "partition", "offset", "key_text", "value_text"]
    assert _rows(out, cols) == _rows(expected, cols)


@pytest.fixture()
def newest_first(small):
    """The crash log as files that arrive in reverse, so that most messages are days late."""
    folder = tempfile.mkdtemp(prefix="quarry-log-")
    _split_log(small, "crash_feed", 4, folder)
    for i in range(4):
        os.utime(os.path.join(folder, f"crash_feed-{i:03d}.parquet"), (1_700_000_000 - i * 10,) * 2)
    return folder


def _published(spark, run):
    return sorted((r["partition"], r["offset"]) for r in read_log(spark, f"{run}/processed_log", [feeds.PROCESSED_TOPIC]).collect())


@pytest.mark.parametrize("log", ["split_small", "newest_first"])
def test_stream_pairs_equal_batch_pairs(spark, log, small, request):
    got = jobs.stream_pairs_into(spark, request.getfixturevalue(log), tempfile.mkdtemp(prefix="quarry-run-"), 2)
    expected = feeds.batch_pair(spark, small)
    assert _rows(got, got.columns) == _rows(expected, got.columns)


def test_enrichment_survives_restart_and_publishes_each_pair_once(spark, small):
    log = tempfile.mkdtemp(prefix="quarry-log-")
    run = tempfile.mkdtemp(prefix="quarry-run-")
    _split_log(small, "crash_feed", 4, log, upto=2)
    first = jobs.stream_enrich_into(spark, log, run, 1)
    assert _published(spark, run) == _rows(first, ["accident_partition", "accident_offset"])
    _split_log(small, "crash_feed", 4, log)
    got = jobs.stream_enrich_into(spark, log, run, 1)
    expected = feeds.stream_enrich_batch(spark, small)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    assert _published(spark, run) == _rows(expected, ["accident_partition", "accident_offset"])
    assert "label" not in feeds.FEATURES


def test_late_message_undoes_a_pair_across_midnight(spark, small):
    """Made-up messages: a late one replaces the pending message, and the only pair of its day goes."""
    found = pq.read_table(os.path.join(small, "crash_feed.parquet")).to_pandas()
    rejected = {(r["topic"], r["partition"], r["offset"]) for r in feeds.rejects(spark, small).collect()}
    good = found[[k not in rejected for k in zip(found["topic"], found["partition"], found["offset"])]]
    accident = good[good["topic"] == feeds.ACCIDENT_TOPIC].iloc[0]
    road = good[good["topic"] == feeds.ROAD_TOPIC].iloc[0]
    midnight = pd.Timestamp("2025-03-05", tz="UTC")

    def message(of, seconds, offset):
        return {**of.to_dict(), "key": b"1", "offset": offset, "timestamp": midnight + pd.Timedelta(seconds=seconds)}

    log = tempfile.mkdtemp(prefix="quarry-log-")
    pq.write_table(pq.read_table(os.path.join(small, "crashes.parquet")), os.path.join(log, "crashes.parquet"))
    parts = [[message(accident, -20, 1), message(road, 10, 2)], [message(road, -10, 3)]]
    run = tempfile.mkdtemp(prefix="quarry-run-")
    schema = pq.read_schema(os.path.join(small, "crash_feed.parquet"))
    pairs = []
    for i, rows in enumerate(parts):
        pq.write_table(pa.Table.from_pandas(pd.DataFrame(rows), schema=schema, preserve_index=False), os.path.join(log, f"crash_feed-{i}.parquet"))
        got = jobs.stream_enrich_into(spark, log, run)
        pairs.append([r["accident_offset"] for r in got.collect()])
        assert len(_published(spark, run)) == got.count()
    roads = [r["road_offset"] for r in jobs.stream_pairs_into(spark, log, run).collect()]
    assert pairs == [[1], [1]] and roads == [3]


def test_tables_stored_as_folders(spark, small):
    folder = tempfile.mkdtemp(prefix="quarry-log-")
    for name in ("crash_feed", "feature_feed", "crashes"):
        os.mkdir(os.path.join(folder, f"{name}.parquet"))
        table = pq.read_table(os.path.join(small, f"{name}.parquet"))
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(folder, f"{name}.parquet", "part-0.parquet"))
        pq.write_table(table.slice(half), os.path.join(folder, f"{name}.parquet", "part-1.parquet"))
    assert jobs.topic_subscribe(spark, folder).count() == feeds.crash_feed(spark, small).count()
    assert jobs.stream_pair(spark, folder).count() == feeds.batch_pair(spark, small).count()


def test_live_enrichment_takes_in_a_growing_log(spark, small):
    log = tempfile.mkdtemp(prefix="quarry-log-")
    run = tempfile.mkdtemp(prefix="quarry-run-")
    _split_log(small, "crash_feed", 3, log, upto=1)
    tables, query = jobs.start_pairing(spark, log, run, trigger={"processingTime": "200 milliseconds"})
    query.processAllAvailable()
    before = tables.pairs().count()
    _split_log(small, "crash_feed", 3, log)
    jobs.finish(query)
    report = tables.daily_report().collect()
    assert before < tables.pairs().count() == sum(r["pairs"] for r in report) == feeds.batch_pair(spark, small).count()
    assert sum(r["messages"] for r in report) == feeds.crash_feed(spark, small).count()
    assert all(r["messages"] >= r["rejected"] >= 0 and r["unpaired"] >= 0 for r in report)
    assert sum(r["messages"] - r["rejected"] - r["unpaired"] for r in report) == 2 * sum(r["pairs"] for r in report)


def test_training_in_any_order_and_after_a_restart_equals_batch(spark, small):
    log = tempfile.mkdtemp(prefix="quarry-log-")
    run = tempfile.mkdtemp(prefix="quarry-run-")
    table = arrival_order(pq.read_table(os.path.join(small, "feature_feed.parquet")))
    step = -(-table.num_rows // 3)
    expected = feeds.stream_train_batch(spark, small)
    for part in (1, 2, 0):  # the oldest rows come last
        pq.write_table(table.slice(part * step, step), os.path.join(log, f"feature_feed-{part}.parquet"))
        got = jobs.stream_train_into(spark, log, run)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns) and got.count() > 0
    stored = spark.read.parquet(f"{run}/history").orderBy("seq").collect()
    snapshot = json.loads(spark.read.text(f"{run}/latest").first()[0])
    assert len(stored) == expected.count() and snapshot["seq"] == stored[-1]["seq"] and snapshot["samples"] == stored[-1]["samples"]


@pytest.mark.parametrize("log", ["split_small", "newest_first"])
def test_change_log_alone_gives_the_grid(spark, log, small, request):
    run = tempfile.mkdtemp(prefix="quarry-run-")
    grid = {(r[0], r[1]): tuple(r)[2:] for r in jobs.live_grid_into(spark, request.getfixturevalue(log), run, 1).collect()}
    expected = {}
    for r in feeds.stream_enrich_batch(spark, small).collect():
        cell = expected.setdefault((r["crash_day_of_week"], r["crash_hour"]), [0, 0, 0])
        for k, yes in enumerate((True, r["label"] == 1, r["label"] is None)):
            cell[k] += yes
    assert grid == {k: tuple(v) for k, v in expected.items()}
    standing = {}
    sent = read_log(spark, f"{run}/change_log", [jobs.CHANGES_TOPIC]).collect()
    for change in sorted((json.loads(bytes(r["value"])) for r in sent), key=lambda c: c["batch"]):
        pair = tuple(change["pair"].values())
        standing[pair] = standing.get(pair, 0) + change["change"]
        assert standing[pair] in (0, 1)
    if log == "newest_first":
        assert len(sent) >= sum(standing.values())


def test_a_message_pairs_its_own_key_only(spark, small, monkeypatch):
    """Made-up messages: one key has messages around every midnight, another gets a new one."""
    found = pq.read_table(os.path.join(small, "crash_feed.parquet")).to_pandas()
    rejected = {(r["topic"], r["partition"], r["offset"]) for r in feeds.rejects(spark, small).collect()}
    good = found[[k not in rejected for k in zip(found["topic"], found["partition"], found["offset"])]]
    sides = [good[good["topic"] == t].iloc[0].to_dict() for t in (feeds.ACCIDENT_TOPIC, feeds.ROAD_TOPIC)]
    first = pd.Timestamp("2025-03-05", tz="UTC")
    rows = [{**sides[k % 2], "key": b"busy", "offset": 10 + k, "timestamp": first + pd.Timedelta(days=k // 2, seconds=20 * (k % 2) - 10)} for k in range(20)]
    late = [{**sides[k], "key": b"new", "offset": 100 + k, "timestamp": first + pd.Timedelta(days=4, hours=3, seconds=k)} for k in (0, 1)]
    log, run = tempfile.mkdtemp(prefix="quarry-log-"), tempfile.mkdtemp(prefix="quarry-run-")
    pq.write_table(pq.read_table(os.path.join(small, "crashes.parquet")), os.path.join(log, "crashes.parquet"))
    paired = []
    real = feeds.paired_rows
    monkeypatch.setattr(feeds, "paired_rows", lambda rows, *rest: (paired.append(rows.count()), real(rows, *rest))[1])
    for i, part in enumerate((rows, late)):
        pq.write_table(pa.Table.from_pandas(pd.DataFrame(part), schema=pq.read_schema(os.path.join(small, "crash_feed.parquet")), preserve_index=False),
                       os.path.join(log, f"crash_feed-{i}.parquet"))
        got = jobs.stream_pairs_into(spark, log, run).count()
    assert paired == [20, 2] and got == 11


def test_current_record_of_each_crash(spark, newest_first, small):
    got = jobs.current_crashes_into(spark, newest_first, tempfile.mkdtemp(prefix="quarry-run-"), 1)
    accepted = feeds.checked_feed(spark, small).where("reason IS NULL").collect()
    newest = {}
    for r in sorted(accepted, key=lambda r: (r["ts"], r["topic"], r["partition"], r["offset"])):
        newest[r["key_text"], r["side"]] = r
    found = {r["key_text"]: r for r in got.collect()}
    assert set(found) == {k for k, _ in newest}
    for key, row in found.items():
        for side, fields in feeds.SIDE_FIELDS.items():
            of = newest.get((key, side))
            assert row[f"{side}_ts"] == (of and of["ts"]) and all(row[f] == (of and of[f]) for f in fields)


def test_current_records_of_one_batch_are_read_without_a_shuffle(spark, newest_first, small):
    """The same records as from several batches; they are merged with one shuffle."""
    several = jobs.current_crashes_into(spark, newest_first, tempfile.mkdtemp(prefix="quarry-run-"), 1)
    one = jobs.current_crashes_into(spark, newest_first, tempfile.mkdtemp(prefix="quarry-run-"))
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange") for df in (one, several)]
    assert shuffles == [0, 1] and sorted(map(str, one.collect())) == sorted(map(str, several.collect()))


def test_newest_message_of_each_side(spark):
    """Made-up messages: ties in time, a repeated message, a key with one side, a null field in the newest one."""
    schema = "key_text string, side string, ts long, topic string, partition int, offset long, " + ", ".join(
        f"{f} {'int' if f in feeds.ACCIDENT_NUMBERS else 'string'}" for f in feeds.PAYLOAD_FIELDS)
    rows = [("a", "accident", 1, "t", 0, 5), ("a", "accident", 2, "t", 0, 1), ("a", "accident", 2, "t", 1, 0), ("a", "accident", 2, "t", 1, 0),
            ("a", "road", 7, "u", 0, 0), ("a", "road", 7, "t", 9, 9), (" a", "road", None, "t", 0, 0), ("", "road", 3, "t", 0, 2)]
    text = lambda r: [None if r[3:] == ("t", 1, 0) and f == "crash_type" else 4 if f in feeds.ACCIDENT_NUMBERS else f"{r[3:]}" for f in feeds.PAYLOAD_FIELDS]
    newest = feeds.newest_messages(feeds.by_side(spark.createDataFrame([(*r, *text(r)) for r in rows], schema)))
    got = {r["key_text"]: r for r in feeds.current_crashes(newest.selectExpr("*", "0 AS batch")).collect()}
    assert {k: (r["accident_ts"], r["first_crash_type"], r["crash_type"], r["road_ts"], r["road_defect"]) for k, r in got.items()} == {
        "a": (2, "('t', 1, 0)", None, 7, "('u', 0, 0)"), " a": (None, None, None, None, "('t', 0, 0)"), "": (None, None, None, 3, "('t', 0, 2)")}
