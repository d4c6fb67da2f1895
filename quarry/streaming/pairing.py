"""Pairing of a growing message log, kept right for messages in any order.

Each micro-batch adds its messages to a table kept by day and then pairs anew what
it may have changed: its own keys, on the days of their new messages.  Messages
further apart than the pairing window can't affect each other, so a key's other
days only join in while it has messages shortly before or after a midnight.  The
stored messages of a key are thus its pending state, read only when the key
gets a message; a late message corrects its key, however late it is, and nothing is
held in memory between batches.

What comes out is a change log: a pair is added by one row and, if a late message
undoes it, withdrawn by another.  Nothing written is edited, and the rows
of a pair add up to 1 while it stands and to 0 otherwise.

Everything a batch writes replaces what an earlier attempt at the same batch
wrote, so a restart neither loses nor repeats pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import utc_day
from quarry.plans import feeds
from quarry.session import materialize
from quarry.sources.tables import load_if_written

DAY = 86_400_000_000  # microseconds
KEY_DAY = ["key_text", "day"]
PAIR_ID = ["accident_partition", "accident_offset", "road_partition", "road_offset"]


def standing_pairs(changes: DataFrame) -> DataFrame:
    """The pairs that a change log leaves: those added once more than withdrawn."""
    columns = [c for c in changes.columns if c not in ("change", "batch")]
    return changes.groupBy(*columns).agg(F.sum("change").alias("change")).where("change > 0").drop("change")


def _partitions(rows: DataFrame, *names: str) -> list[tuple]:
    """The values of partition columns in ``rows``: few, whatever the number of rows."""
    return [tuple(r) for r in rows.select(*names).distinct().collect()]


class PairingTables:
    """Tables of one pairing run in ``folder``: ``messages``, ``rejects``, ``changes`` and what is published.

    ``publish`` turns pairs into the messages of ``processed_log``, which holds one
    per standing pair.  ``announce`` is called with every micro-batch's changes and its number.
    """

    def __init__(self, spark: SparkSession, folder: str, vocabulary: DataFrame, publish=None,
                 ttl_seconds: int = feeds.PAIR_TTL_SECONDS, announce=None):
        self.spark, self.folder, self.vocabulary = spark, folder.rstrip("/"), vocabulary
        self.publish, self.announce, self.ttl_seconds = publish, announce, ttl_seconds

    # -- one micro-batch ---------------------------------------------------------------------
    def step(self, log: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of the raw log and correct the pairs of its keys."""
        checked = feeds.checked_messages(log, self.vocabulary).withColumn("day", utc_day(F.col("ts"))).persist()
        try:
            for name, rows in (("messages", feeds.encoded_rows(checked, "day")),
                               ("rejects", checked.where("reason IS NOT NULL").select(*feeds.MESSAGE_ID, "reason", "day"))):
                rows.write.mode("overwrite").partitionBy("day").parquet(f"{self.folder}/{name}/batch={batch_id}")
            ahead = materialize(checked.where("reason IS NULL").select("key_text", "day").distinct())
        finally:
            checked.unpersist()
        changes = self._changes(ahead, batch_id)
        if changes is not None:
            changes.write.mode("overwrite").partitionBy("day").parquet(f"{self.folder}/changes/batch={batch_id}")
            if self.announce is not None:
                self.announce(self.changes().where(F.col("batch") == batch_id), batch_id)
            if self.publish is not None:
                self._publish(batch_id)

    def messages(self) -> DataFrame:
        return self._table("messages")

    def changes(self) -> DataFrame | None:
        """The change log: pairs with ``change`` 1 (added) or -1 (withdrawn) and the ``batch`` that brought it."""
        return self._table("changes")

    def _table(self, name: str) -> DataFrame | None:
        return load_if_written(self.spark, f"{self.folder}/{name}")

    def _changes(self, ahead: DataFrame, batch_id: int) -> DataFrame | None:
        """Pairs that the messages of ``ahead``, keys and days, add and withdraw."""
        days = [d for d, in _partitions(ahead, "day")]
        if not days:
            return None
        messages, region, every = self.messages().where(F.col("batch") <= batch_id), ahead, set(days)
        time, ttl = F.unix_micros("ts") % DAY, F.lit(self.ttl_seconds * 1_000_000)
        beside = F.when(time <= ttl, -1).when(time >= DAY - ttl, 1)
        while days:
            near = messages.where(F.col("day").isin(days) & beside.isNotNull()).join(ahead, KEY_DAY, "left_semi")
            ahead = materialize(near.select("key_text", F.date_add("day", beside).alias("day")).distinct().join(region, KEY_DAY, "left_anti"))
            region, days = region.union(ahead), [d for d, in _partitions(ahead, "day")]
            every.update(days)

        rows = materialize(messages.where(F.col("day").isin(every)).join(region, KEY_DAY, "left_semi").drop("batch", "day"))
        now = feeds.paired_rows(rows, self.ttl_seconds).withColumn("day", utc_day(F.greatest("accident_ts", "road_ts")))
        log = self.changes()
        if log is None:
            return now.withColumn("change", F.lit(1))
        before = standing_pairs(log.where((F.col("batch") < batch_id) & F.col("day").isin(every)).join(region, KEY_DAY, "left_semi"))
        both = now.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
        return both.groupBy(*now.columns).agg(F.sum("change").cast("int").alias("change")).where("change <> 0")

    def _publish(self, batch_id: int) -> None:
        """Publish added pairs with their batch, and take withdrawn ones out of the batches that published them."""
        log, path = self.changes(), f"{self.folder}/processed_log"
        mine = log.where(F.col("batch") == batch_id)
        self.publish(mine.where("change = 1")).write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")
        gone = mine.where("change = -1").select(*PAIR_ID, "day")
        days = [d for d, in _partitions(gone, "day")]
        if not days:
            return
        added = log.where(F.col("day").isin(days) & (F.col("change") == 1) & (F.col("batch") < batch_id))
        for batch, day in _partitions(added.join(gone, [*PAIR_ID, "day"], "left_semi"), "batch", "day"):
            later = log.where((F.col("day") == day) & (F.col("batch") > batch) & (F.col("change") == -1))
            left = added.where((F.col("batch") == batch) & (F.col("day") == day)).join(later, PAIR_ID, "left_anti")
            self.publish(left).drop("day").write.mode("overwrite").parquet(f"{path}/batch={batch}/day={day}")

    # -- results -------------------------------------------------------------------------------
    def pairs(self) -> DataFrame:
        """All pairs so far: both messages' positions and times, the 13 features, the label and the later message's day."""
        log = self.changes()
        return self.spark.createDataFrame([], feeds.PAIR_SCHEMA + ", day date") if log is None else standing_pairs(log)

    def daily_report(self) -> DataFrame:
        """Per day of a message's time: messages, rejected ones, pairs by their later message, and unpaired messages."""
        counts = []
        found = self.pairs()
        for rows, column in ((self.messages(), "accepted"), (self._table("rejects"), "rejected"), (found, "pairs")):
            if rows is not None:
                counts.append(rows.select("day", *[F.lit(int(c == column)).alias(c) for c in ("accepted", "rejected", "pairs", "paired")]))
        for ts in ("accident_ts", "road_ts"):
            counts.append(found.select(utc_day(F.col(ts)).alias("day"), *[F.lit(int(c == "paired")).alias(c) for c in ("accepted", "rejected", "pairs", "paired")]))
        every = counts[0]
        for rows in counts[1:]:
            every = every.unionByName(rows)
        total = every.groupBy("day").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("accepted", "rejected", "pairs", "paired")])
        return total.select("day", (F.col("accepted") + F.col("rejected")).alias("messages"), "rejected", "pairs",
                            (F.col("accepted") - F.col("paired")).alias("unpaired"))
