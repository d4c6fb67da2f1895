"""Streaming jobs over the message logs.

Every job reads its log as a stream from the earliest message, writes to
checkpointed tables in its run folder and returns what they hold.  ``trigger`` says how
it runs: by default to the end of the log as it is at the start
(``{"availableNow": True}``); with ``{"processingTime": "1 minute"}`` it takes in
new messages at that interval.  ``start_*`` functions return the running query,
which goes on until it is stopped; the others wait until the log has been taken
in.  Started again on the same folder, a job continues from its checkpoint
without losing or repeating output.

``stream`` may be any message log: ``topics.subscribe`` reads files or a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import exports, feeds
from quarry.session import run_folder
from quarry.sources import topics
from quarry.sources.tables import load_if_written, read_table
from quarry.streaming.pairing import PAIR_ID, PairingTables
from quarry.streaming.training import RollingTrainer

TO_THE_END = {"availableNow": True}
CHANGES_TOPIC = "pair_changes"


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``source`` from the start.

    The table is ``<name>.parquet``, a file or a folder of part files, or a log
    that grows by files whose names start with ``<name>``.
    """
    path = f"{source.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def finish(query: StreamingQuery) -> None:
    """Wait until a query has taken in the log as it is now, and stop it; raise what it failed with."""
    if query.isActive:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ subscribe

def topic_subscribe_into(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None,
                         stream: DataFrame | None = None) -> DataFrame:
    if stream is None:
        stream = table_stream(spark, source, "crash_feed", max_files_per_trigger)
    wanted = stream.where(F.col("topic").isin(feeds.ACCIDENT_TOPIC, feeds.ROAD_TOPIC))
    run_to_end(feeds.message_text(wanted).writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoints/messages")
               .option("path", f"{folder}/messages").outputMode("append").trigger(**TO_THE_END).start())
    return spark.read.parquet(f"{folder}/messages")


def topic_subscribe(spark: SparkSession, source: str) -> DataFrame:
    """Every message of both crash topics once, with position, key and value text."""
    return topic_subscribe_into(spark, source, run_folder(spark, "crash_topic_subscribe"))


# --------------------------------------------------------------- pair, enrich

def _vocabulary_once(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """The vocabulary, computed once from the crash table and kept with the run."""
    path = f"{folder}/vocabulary"
    if load_if_written(spark, path) is None:
        feeds.vocabulary_of(read_table(spark, source, "crashes")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def processed_messages(pairs: DataFrame) -> DataFrame:
    """One processed-topic message per pair: key text and ``{"features": {...}, "label": ...}``.

    The accident message's partition and offset position the derived message,
    so (partition, offset) stays unique in the processed log, and the later of
    both times is its time.
    """
    value = F.to_json(F.struct(F.struct(*[F.col(c) for c in feeds.FEATURES]).alias("features"), F.col("label")),
                      {"ignoreNullFields": "false"})
    return pairs.select(F.encode("key_text", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
                        F.lit(feeds.PROCESSED_TOPIC).alias("topic"),
                        F.col("accident_partition").alias("partition"), F.col("accident_offset").alias("offset"),
                        F.greatest("accident_ts", "road_ts").alias("timestamp"), F.lit(0).alias("timestampType"), "day")


def change_messages(changes: DataFrame, batch_id: int) -> DataFrame:
    """Rows of a pairing run's change log as messages of the changes topic.

    The value is ``{"change": 1 or -1, "batch": ..., "pair": {...}, "features": {...}, "label": ...}``.  A
    broker may deliver a batch twice after a failure; readers know a repeat by batch and pair.
    """
    value = F.to_json(F.struct("change", F.lit(batch_id).alias("batch"), F.struct(*PAIR_ID).alias("pair"),
                               F.struct(*feeds.FEATURES).alias("features"), "label"), {"ignoreNullFields": "false"})
    return topics.as_messages(changes.select("key_text", value.alias("value")), CHANGES_TOPIC, F.col("key_text"), F.col("value"))


def pairs_per_hour(log: DataFrame) -> DataFrame:
    """Pairs by the accident's weekday and hour, kept from the messages of the changes topic alone."""
    sent = "change int, batch long, pair string, features struct<crash_day_of_week: int, crash_hour: int>, label int"
    changes = log.select(F.from_json(F.col("value").cast("string"), sent).alias("sent")).select("sent.*").distinct()
    count = lambda kept, name: F.sum(F.when(kept, F.col("change")).otherwise(0)).cast("bigint").alias(name)
    return (changes.groupBy("features.crash_day_of_week", "features.crash_hour")
            .agg(count(F.lit(True), "pairs"), count(F.col("label") == 1, "injury"), count(F.col("label").isNull(), "unlabelled")).where("pairs > 0"))


def start_pairing(spark: SparkSession, source: str, folder: str, publish: bool = True, stream: DataFrame | None = None,
                  max_files_per_trigger: int | None = None, trigger: dict | None = None,
                  changes_to: dict | None = None) -> tuple[PairingTables, StreamingQuery]:
    """Start pairing the crash topics into ``folder``; with ``publish``, also write ``processed_log`` there.

    ``stream``: the crash log as a stream; by default ``crash_feed`` in ``source``.
    ``changes_to``: where added and withdrawn pairs go as messages while the stream runs,
    ``{"fmt": "kafka", "options": {...}}`` for a broker or ``{}`` for ``change_log`` in ``folder``.
    """
    def announce(changes: DataFrame, batch_id: int) -> None:
        # Each batch has a folder of its own, which a second attempt at it replaces.
        messages, log = change_messages(changes, batch_id), f"{folder}/change_log/batch={batch_id}"
        topics.publish(messages, log, **{"mode": "overwrite", **changes_to})

    if stream is None:
        stream = table_stream(spark, source, "crash_feed", max_files_per_trigger)
    tables = PairingTables(spark, folder, _vocabulary_once(spark, source, folder), processed_messages if publish else None,
                           announce=None if changes_to is None else announce)
    query = (stream.writeStream.foreachBatch(tables.step).option("checkpointLocation", f"{folder}/checkpoints/pairs")
             .trigger(**(trigger or TO_THE_END)).start())
    return tables, query


def stream_pairs_into(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pair the log to its end in ``folder``; both messages' positions and times."""
    tables, query = start_pairing(spark, source, folder, False, max_files_per_trigger=max_files_per_trigger)
    run_to_end(query)
    return tables.pairs().select("key_text", "accident_partition", "accident_offset", "accident_ts",
                                 "road_partition", "road_offset", "road_ts")


def stream_pair(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of the two crash sides made continuously from the live topics."""
    return stream_pairs_into(spark, source, run_folder(spark, "crash_feed_stream_pair"))


def stream_enrich_into(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None,
                       stream: DataFrame | None = None) -> DataFrame:
    """Pair and encode the crash topics to the end of the log; publish one processed message per returned row."""
    tables, query = start_pairing(spark, source, folder, True, stream, max_files_per_trigger)
    run_to_end(query)
    return tables.pairs().select("key_text", "accident_partition", "accident_offset", *feeds.FEATURES, "label")


def stream_enrich(spark: SparkSession, source: str) -> DataFrame:
    """Stream-paired, encoded crash records: the rows published to the processed topic."""
    return stream_enrich_into(spark, source, run_folder(spark, "crash_stream_enrich"))


def stream_live(spark: SparkSession, source: str, interval: str = "1 second") -> DataFrame:
    """Enrichment that keeps running at an interval; what each day's messages came to.

    Stops once it has caught up with the log; ``start_pairing`` leaves it running.
    """
    tables, query = start_pairing(spark, source, run_folder(spark, "crash_stream_live"), trigger={"processingTime": interval})
    finish(query)
    return tables.daily_report()


def live_grid_into(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    tables, query = start_pairing(spark, source, folder, False, None, max_files_per_trigger, changes_to={})
    run_to_end(query)
    return pairs_per_hour(topics.read_log(spark, f"{folder}/change_log", [CHANGES_TOPIC]))


def live_grid(spark: SparkSession, source: str) -> DataFrame:
    """The dashboard's hour-by-weekday grid of paired crashes, as a reader of the change log keeps it."""
    return live_grid_into(spark, source, run_folder(spark, "crash_live_grid"))


# -------------------------------------------------------------------- newest messages

def current_crashes_into(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every key's newest accepted message of each side in ``folder`` while the log is taken in."""
    vocabulary = _vocabulary_once(spark, source, folder)

    def step(log: DataFrame, batch_id: int) -> None:
        accepted = feeds.checked_messages(log, vocabulary).where("reason IS NULL")
        feeds.newest_messages(feeds.by_side(accepted)).write.mode("overwrite").parquet(f"{folder}/newest/batch={batch_id}")

    run_to_end(table_stream(spark, source, "crash_feed", max_files_per_trigger).writeStream.foreachBatch(step)
               .option("checkpointLocation", f"{folder}/checkpoints/newest").trigger(**TO_THE_END).start())
    return feeds.current_crashes(spark.read.parquet(f"{folder}/newest"))


def current_crashes(spark: SparkSession, source: str) -> DataFrame:
    """One row per crash in the message log: the newest accident and road message, however far apart."""
    return current_crashes_into(spark, source, run_folder(spark, "crash_feed_current"))


# -------------------------------------------------------------------- training

def start_training(spark: SparkSession, source: str, folder: str, stream: DataFrame | None = None,
                   max_files_per_trigger: int | None = None, trigger: dict | None = None) -> tuple[RollingTrainer, StreamingQuery]:
    """Start the rolling trainer over the processed topic; by default ``feature_feed`` in ``source``."""
    if stream is None:
        stream = table_stream(spark, source, "feature_feed", max_files_per_trigger)
    trainer = RollingTrainer(spark, folder, feeds.FEATURES, feeds.WINDOW_SIZE)
    query = (stream.writeStream.foreachBatch(lambda log, n: trainer.step(feeds.decode_features(log), n))
             .option("checkpointLocation", f"{folder}/checkpoints/train").trigger(**(trigger or TO_THE_END)).start())
    return trainer, query


def stream_train_into(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None,
                      stream: DataFrame | None = None) -> DataFrame:
    """Train to the end of the processed topic; the stored metrics history."""
    trainer, query = start_training(spark, source, folder, stream, max_files_per_trigger)
    run_to_end(query)
    return trainer.store_history()


def stream_train(spark: SparkSession, source: str) -> DataFrame:
    """Cumulative in-sample metrics after every refit, from the processed topic read as a stream."""
    return stream_train_into(spark, source, run_folder(spark, "crash_stream_train"))


# ----------------------------------------------------------------- whole chain

def end_to_end(spark: SparkSession, source: str) -> DataFrame:
    """Publish both crash slices, pair and encode them as a stream, train on the processed topic.

    Returns the model page's metrics history: cumulative in-sample metrics after
    every refit.  The latest snapshot is also written as JSON under the run's
    ``train/latest`` folder, where the model page reads it.
    """
    return end_to_end_into(spark, source, run_folder(spark, "crash_stream_end_to_end"))


def end_to_end_into(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """The whole chain in ``folder``: crash_log, processed_log, train (history, latest snapshot)."""
    log = f"{folder}/crash_log"
    topics.publish(exports.crash_messages(read_table(spark, source, "crashes")), log)
    stream_enrich_into(spark, source, folder, stream=topics.subscribe(spark, log, [feeds.ACCIDENT_TOPIC, feeds.ROAD_TOPIC]))
    processed = topics.subscribe(spark, f"{folder}/processed_log", [feeds.PROCESSED_TOPIC])
    return stream_train_into(spark, source, f"{folder}/train", stream=processed)
