"""Rolling logistic training on a stream of processed messages, one micro-batch at a time.

Rows are numbered by message time, and every row ends a count window with a
model of its own.  An index holds, per period of message time, how many rows
there are and the totals of their windows' confusion counts; running sums over
it give any row's number, and its totals the latest metrics.  A micro-batch
therefore reads only the periods that its rows fall into and those within a
window's length of them.  A late message changes its period's counts and the
windows that hold it; later rows move up without being read.

Each micro-batch stores a new version of the periods that it changes, the index
last.  A batch that runs again after a failure starts from the versions before
it and replaces what it wrote, so nothing is counted twice and a restarted
query goes on from the stored rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.operators import windows
from quarry.operators.ordering import running_sums, sequence_numbers
from quarry.session import materialize
from quarry.sources.metric_files import write_json_record
from quarry.sources.tables import load_if_written

MESSAGE = ["partition", "offset"]
CELLS = windows.CELLS
INDEX_SCHEMA = "period bigint, rows bigint, last_fit bigint, tn bigint, fp bigint, fn bigint, tp bigint, batch int"
HISTORY_SCHEMA = ("seq bigint, samples bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, "
                  "precision double, recall double, f1 double")
#: Up to this many separate stretches of time are named in the scan's filter; the join after it is exact.
FILTERED_STRETCHES = 64


def _in_time(first: int, last: int) -> WindowSpec:
    """A window over the index, which has one row per period of time, however many messages there are."""
    return Window.orderBy("period").rowsBetween(first, last)


def _before(value: Column) -> Column:
    """Sum of ``value`` over all earlier periods."""
    return F.sum(value).over(_in_time(Window.unboundedPreceding, 0)) - value


class RollingTrainer:
    """Stored rows, fits, metrics history and latest snapshot of one rolling-training stream."""

    def __init__(self, spark: SparkSession, folder: str, features: list[str], size: int = 100, period_seconds: int = 3600):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.features, self.size, self.period_seconds = features, size, period_seconds

    def step(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of decoded rows; those with a ``status`` other than ``ok`` are left out."""
        batch = batch.persist()  # else the decoding would run again inside the filter
        accepted = batch.where(F.col("status") == "ok") if "status" in batch.columns else batch
        period = F.floor(F.unix_seconds("ts") / self.period_seconds).alias("period")
        (accepted.select(period, "ts", *MESSAGE, *self.features, "label").sortWithinPartitions("period")
         .write.mode("overwrite").parquet(f"{self.folder}/rows/batch={batch_id}"))
        batch.unpersist()

        periods = materialize(self._placed_periods(batch_id))
        stretches = (periods.where("needed").groupBy("stretch").agg(F.min("period"), F.max("period"))
                     .limit(FILTERED_STRETCHES + 1).collect())
        if not stretches:
            return
        within = F.lit(True) if len(stretches) > FILTERED_STRETCHES else reduce(
            Column.__or__, [F.col("period").between(first, last) for _, first, last in stretches])
        stored = self.spark.read.parquet(f"{self.folder}/rows").where(within & (F.col("batch") <= batch_id))
        places = periods.where("needed").select("period", "before", "skipped", "changed")
        numbered = sequence_numbers(stored.join(places, "period"), ["ts", *MESSAGE], "seq")
        numbered = numbered.withColumn("seq", F.col("seq") + F.col("skipped")).persist()
        try:
            self._store_fits(numbered, periods, within, batch_id)
        finally:
            numbered.unpersist()
        self._store_index(periods, batch_id)
        self._store_snapshot()

    def _index(self, before_batch: int | None = None) -> DataFrame:
        """Newest version of each period's counts; only those older than a batch, if one is given."""
        found = load_if_written(self.spark, f"{self.folder}/index")
        if found is None:
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        if before_batch is not None:
            found = found.where(F.col("batch") < before_batch)
        return (found.groupBy("period").agg(F.max_by(F.struct("rows", "last_fit", *CELLS, "batch"), "batch").alias("newest"))
                .select("period", "newest.*"))

    def _placed_periods(self, batch_id: int) -> DataFrame:
        """All periods with this batch's rows counted in, and what the batch has to do with each.

        ``changed``: some window that ends here holds a new row.  ``needed``: its
        rows belong to such a window.  ``before`` counts all earlier rows,
        ``skipped`` those in periods that aren't needed; needed periods with none
        of these between them have the same ``stretch``.
        """
        new = (self.spark.read.parquet(f"{self.folder}/rows/batch={batch_id}").groupBy("period")
               .agg(F.count(F.lit(1)).alias("new")))
        counted = (self._index(batch_id).select("period", "rows", F.col("batch").alias("version")).join(new, "period", "full")
                   .select("period", "version", "new", (F.coalesce("rows", F.lit(0)) + F.coalesce("new", F.lit(0))).alias("rows")))
        placed = counted.withColumn("before", _before(F.col("rows"))).withColumn("end", F.col("before") + F.col("rows"))
        is_new, reach = F.col("new").isNotNull(), self.size - 1
        new_until = F.max(F.when(is_new, F.col("end"))).over(_in_time(Window.unboundedPreceding, 0))
        new_from = F.min(F.when(is_new, F.col("before") + 1)).over(_in_time(0, Window.unboundedFollowing))
        changed = F.coalesce(F.col("before") + 1 - new_until <= reach, F.lit(False))
        leads_up = F.coalesce(new_from - F.col("end") <= reach, F.lit(False))
        marked = placed.select("period", "version", "rows", "before", changed.alias("changed"), (changed | leads_up).alias("needed"))
        left_out = F.when(F.col("needed"), 0)
        return marked.select("*", _before(left_out.otherwise(F.col("rows"))).alias("skipped"), _before(left_out.otherwise(1)).alias("stretch"))

    def _store_fits(self, numbered: DataFrame, periods: DataFrame, within: Column, batch_id: int) -> None:
        """Fit the windows that hold a row of this batch; store them with the other fits of the changed periods."""
        def around(first: int) -> DataFrame:
            reach = F.explode(F.sequence(F.col("seq") + first, F.col("seq") + (self.size - 1)))
            return numbered.where(F.col("batch") == batch_id).select(reach.alias("seq")).distinct()

        fits = windows.rolling_refit(numbered.join(around(1 - self.size), "seq", "left_semi"), self.features, self.size)
        # A window that now has one class loses its fit, and one that got its second class gains one.
        ends = numbered.where("changed").select("period", "seq", (F.col("seq") - F.col("before")).alias("at"), *MESSAGE)
        current = ends.join(around(0), "seq", "left_semi").join(fits, "seq").select("period", "at", *MESSAGE, *CELLS)
        earlier = load_if_written(self.spark, f"{self.folder}/fits")
        if earlier is not None:
            versions = periods.where("changed").select("period", F.col("version").alias("batch"))
            kept = earlier.where(within & (F.col("batch") < batch_id)).join(versions, ["period", "batch"]).select(*MESSAGE, *CELLS)
            current = current.unionByName(ends.join(around(0), "seq", "left_anti").join(kept, MESSAGE)
                                          .select("period", "at", *MESSAGE, *CELLS))
        current.write.mode("overwrite").parquet(f"{self.folder}/fits/batch={batch_id}")

    def _store_index(self, periods: DataFrame, batch_id: int) -> None:
        totals = (self.spark.read.parquet(f"{self.folder}/fits/batch={batch_id}").groupBy("period")
                  .agg(F.max("at").alias("last_fit"), *[F.sum(c).alias(c) for c in CELLS]))
        (periods.where("changed").select("period", "rows").join(totals, "period", "left").fillna(0, CELLS).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.folder}/index/batch={batch_id}"))

    def _store_snapshot(self) -> None:
        """The metrics after the last fit, from the index alone."""
        index = self._index().withColumn("before", _before(F.col("rows")))
        totals = index.agg(F.max(F.col("before") + F.col("last_fit")).alias("seq"), *[F.sum(c).alias(c) for c in CELLS])
        last = windows.metrics_from_totals(totals.where("seq IS NOT NULL")).first()
        if last is not None:
            write_json_record(self.spark, f"{self.folder}/latest", _snapshot(last.asDict()))

    def history(self) -> DataFrame:
        """Metrics after every fit so far: running totals over all stored fits."""
        fits = load_if_written(self.spark, f"{self.folder}/fits")
        if fits is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        starts = self._index().select("period", "batch", _before(F.col("rows")).alias("before"))
        placed = fits.join(starts, ["period", "batch"]).select((F.col("before") + F.col("at")).alias("seq"), *CELLS)
        totals = running_sums(placed, ["seq"], CELLS)
        return windows.metrics_from_totals(totals.select("seq", *[F.col(f"{c}_cum").alias(c) for c in CELLS]))

    def store_history(self) -> DataFrame:
        """Write the metrics after every fit so far as a table of their own, and read it."""
        self.history().write.mode("overwrite").parquet(f"{self.folder}/history")
        return self.spark.read.parquet(f"{self.folder}/history")


def _snapshot(row: dict) -> dict:
    """The model page's snapshot: samples, metrics and the 2x2 confusion matrix."""
    return {"samples": row["samples"], "accuracy": row["accuracy"], "precision": row["precision"],
            "recall": row["recall"], "f1": row["f1"],
            "confusion_matrix": [[row["tn"], row["fp"]], [row["fn"], row["tp"]]], "seq": row["seq"]}
