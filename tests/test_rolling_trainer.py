"""A late message changes its own windows and the numbering, and nothing else is read or fitted again."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from quarry.operators import windows
from quarry.streaming.training import RollingTrainer

SIZE, FEATURES = 10, ["a", "b"]


def _messages(n: int) -> list[tuple]:
    """One message a minute with a long gap in the middle, made up for the test; stretches of one label leave windows without a fit."""
    draw, start = random.Random(5), datetime(2025, 3, 1, tzinfo=timezone.utc)
    return [(start + timedelta(minutes=i + (5000 if i > n // 2 else 0)), i % 3, i, draw.randint(0, 5), draw.randint(0, 3),
             0 if 60 < i < 85 else draw.randint(0, 1)) for i in range(n)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, partition int, offset bigint, a int, b int, label int")


def _expected(spark, messages):
    numbered = spark.createDataFrame([(k, *m[3:]) for k, m in enumerate(sorted(messages), 1)], "seq bigint, a int, b int, label int")
    totals, out = [0] * 4, []
    for row in sorted(windows.rolling_refit(numbered, FEATURES, SIZE).collect()):
        totals = [t + c for t, c in zip(totals, row[1:])]
        out.append((row["seq"], sum(totals), *totals))
    return out


def _got(trainer):
    return sorted(tuple(r)[:6] for r in trainer.history().collect())


def test_late_messages_touch_only_their_own_periods(spark, tmp_path):
    messages = _messages(300)
    late, very_late, last = messages[150], messages[0], messages[-1]
    trainer = RollingTrainer(spark, str(tmp_path), FEATURES, SIZE, period_seconds=600)
    assert _got(trainer) == []
    trainer.step(_frame(spark, [m for m in messages if m not in (late, very_late, last)]), 0)
    trainer.step(_frame(spark, []), 1)
    for _ in range(2):  # the second time as after a failure
        trainer.step(_frame(spark, [late]), 2)
    assert _got(trainer) == _expected(spark, [m for m in messages if m not in (very_late, last)])

    changed = {r["period"] for r in spark.read.parquet(f"{tmp_path}/index/batch=2").collect()}
    own = int(late[0].timestamp()) // 600
    assert own in changed and len(changed) <= 3  # its own period and those that the next nine rows fall into

    trainer.step(_frame(spark, [very_late, last]), 3)
    assert _got(trainer) == _expected(spark, messages)
    assert spark.read.json(f"{tmp_path}/latest").first()["seq"] == _got(trainer)[-1][0]
