"""Jobs over the message logs: the two crash topics and the processed feature topic.

A message log has a broker's columns: key and value bytes, topic, partition,
offset, timestamp.  Crash messages carry a JSON envelope
``{"timestamp": ..., "accident_data": {...}}``; processed messages carry
``{"features": {...13 ints...}, "label": 0|1}``.  The batch jobs here read the
stored log; the streaming versions in ``quarry.streaming`` apply the same
column expressions to a live log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.text import utc_day, utf8_text, wall_clock
from quarry.operators import evaluation, logistic, pairing, windows
from quarry.operators.features import new_vocabulary_entries, sorted_vocabulary
from quarry.operators.ordering import running_max_before, sequence_numbers
from quarry.operators.prepare import seeded_split
from quarry.plans.crashes import LABEL_ORDER
from quarry.session import LOOKUP_ROWS, computed_once, lookup, materialize, run_folder, spread
from quarry.sources.tables import read_table

ACCIDENT_TOPIC = "accidents_info"
ROAD_TOPIC = "road_conditions"
PROCESSED_TOPIC = "processed_data"
PAIR_TTL_SECONDS = 60
WINDOW_SIZE = 100

ACCIDENT_TEXT = ["first_crash_type"]
ACCIDENT_NUMBERS = ["num_units", "crash_hour", "crash_day_of_week", "crash_month"]
ROAD_FIELDS = ["traffic_control_device", "weather_condition", "lighting_condition", "trafficway_type",
               "alignment", "roadway_surface_cond", "road_defect", "intersection_related_i"]
VOCABULARY_COLUMNS = ["traffic_control_device", "weather_condition", "lighting_condition", "first_crash_type",
                      "trafficway_type", "alignment", "roadway_surface_cond", "road_defect",
                      "intersection_related_i"]
# The 13 model features in order: five accident fields, then the eight road fields.
FEATURES = ACCIDENT_TEXT + ACCIDENT_NUMBERS + ROAD_FIELDS
MESSAGE_ID = ["topic", "partition", "offset"]
# Columns replaced by vocabulary codes: the accident's crash type and label, and the road fields.
CODED_COLUMNS = ["first_crash_type", "crash_type"] + ROAD_FIELDS
# Every field an accident or road payload may carry.
PAYLOAD_FIELDS = ACCIDENT_TEXT + ACCIDENT_NUMBERS + ["crash_type"] + ROAD_FIELDS


# ---------------------------------------------------------------- crash topics

def crash_feed(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "crash_feed")


def message_text(log: DataFrame) -> DataFrame:
    """Position, key and value as text, and the broker time of every message."""
    return log.select("topic", "partition", "offset", F.col("key").cast("string").alias("key_text"),
                      utf8_text("value").alias("value_text"), F.col("timestamp").alias("ts"))


def side_of(topic: Column) -> Column:
    return F.when(topic == ACCIDENT_TOPIC, "accident").otherwise("road")


def decode_envelopes(log: DataFrame) -> DataFrame:
    """Typed fields of each crash message's envelope, plus parse flags kept for validation.

    Each payload field is looked up once into a variant column ``__f_<name>``;
    presence, kind and value are derived from it.
    """
    v = J.parse_json_bytes(F.col("value"))
    staged = spread(log).select("topic", "partition", "offset", F.col("key").cast("string").alias("key_text"),
                        F.col("timestamp").alias("ts"), v.alias("__v"))
    j = F.col("__v")
    staged = staged.select("*", J.is_object(j).alias("__object"),
                           J.field_of(j, "timestamp").alias("__stamp"),
                           J.field_of(j, "accident_data").alias("__payload"))
    payload_ok = F.col("__object") & J.is_object(F.col("__payload"))
    staged = staged.select("*", payload_ok.alias("parsed"),
                           *[J.field_of(F.col("__payload"), n).alias(f"__f_{n}") for n in PAYLOAD_FIELDS])
    sent = wall_clock(J.string_of(F.col("__stamp")))

    def text(name):
        return F.when(F.col("parsed"), J.string_of(F.col(f"__f_{name}"))).alias(name)

    def number(name):
        return F.when(F.col("parsed"), J.int_of(F.col(f"__f_{name}"))).alias(name)

    return staged.select(
        "topic", "partition", "offset", "key_text", "ts", side_of(F.col("topic")).alias("side"),
        "__object", "parsed", F.when(F.col("__object"), sent).alias("sent_at"),
        text("first_crash_type"), *[number(n) for n in ACCIDENT_NUMBERS], text("crash_type"),
        *[text(n) for n in ROAD_FIELDS], *[f"__f_{n}" for n in PAYLOAD_FIELDS])


def envelope_decode(spark: SparkSession, source: str) -> DataFrame:
    """Each crash message's envelope as typed fields, tagged with its side."""
    return decode_envelopes(crash_feed(spark, source)).select(
        "topic", "partition", "offset", "key_text", "side", "parsed", "sent_at", "first_crash_type",
        *ACCIDENT_NUMBERS, "crash_type", *ROAD_FIELDS)


def vocabulary_of(crashes: DataFrame) -> DataFrame:
    """Sorted distinct values of each category column, plus the label's fixed two codes."""
    vocab = sorted_vocabulary(crashes, VOCABULARY_COLUMNS)
    label = crashes.sparkSession.createDataFrame(
        [("crash_type", v, i) for i, v in enumerate(LABEL_ORDER)], "column_name string, value string, code int")
    return vocab.unionByName(label)


def vocabulary(spark: SparkSession, source: str) -> DataFrame:
    return vocabulary_of(read_table(spark, source, "crashes"))


def vocabulary_table(spark: SparkSession, source: str) -> DataFrame:
    """The vocabulary computed once (one scan of the crash table) for repeated lookups."""
    return lookup(vocabulary(spark, source))


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def with_codes(messages: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add each category's code as ``<name>__code``, null for a value that the vocabulary lacks."""
    # One lookup per category column: a join with that column's slice of the vocabulary.
    small = vocab.count() <= LOOKUP_ROWS
    for name in CODED_COLUMNS:
        codes = vocab.where(F.col("column_name") == name).select(
            F.col("value").alias(f"{name}__value"), F.col("code").alias(f"{name}__code"))
        codes = F.broadcast(codes) if small else codes
        messages = messages.join(codes, messages[name] == codes[f"{name}__value"], "left").drop(f"{name}__value")
    return messages


def check_messages(decoded: DataFrame, vocab: DataFrame) -> DataFrame:
    """Decoded messages with ``reason`` (null when accepted) and vocabulary codes of their categories."""
    accident = F.col("side") == "accident"
    present = {n: J.present_variant(F.col(f"__f_{n}")) for n in PAYLOAD_FIELDS}
    missing = F.when(accident, ~_all([present[n] for n in ACCIDENT_TEXT + ACCIDENT_NUMBERS])) \
        .otherwise(~_all([present[n] for n in ROAD_FIELDS]))
    bad_number = accident & ~_all([J.integral_variant(F.col(f"__f_{n}")) for n in ACCIDENT_NUMBERS])
    label_present = present["crash_type"]
    structural = (F.when(F.col("key_text").isNull(), "no_key")
                  .when(~F.col("__object"), "bad_json")
                  .when(~F.col("parsed"), "no_payload")
                  .when(missing, "missing_field")
                  .when(bad_number, "bad_number"))
    out = decoded.withColumn("__structural", structural).withColumn("__label_present", label_present)
    out = with_codes(out, vocab)
    unknown = F.when(accident, F.col("first_crash_type__code").isNull()
                     | (F.col("__label_present") & F.col("crash_type__code").isNull())) \
        .otherwise(~_all([F.col(f"{n}__code").isNotNull() for n in ROAD_FIELDS]))
    reason = F.coalesce(F.col("__structural"), F.when(unknown, F.lit("unknown_value")))
    return out.withColumn("reason", reason)


def checked_messages(log: DataFrame, vocab: DataFrame) -> DataFrame:
    """Messages of a crash log decoded and checked, without the raw JSON fields."""
    checked = check_messages(decode_envelopes(log), vocab)
    return computed_once(checked.drop(*[c for c in checked.columns if c.startswith("__f_")]))


def checked_feed(spark: SparkSession, source: str) -> DataFrame:
    """Every crash message decoded and checked."""
    return checked_messages(crash_feed(spark, source), vocabulary_table(spark, source))


def rejects(spark: SparkSession, source: str) -> DataFrame:
    """Messages that cannot be used, each with the first reason it fails."""
    return checked_feed(spark, source).where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "reason")


def encoded_rows(checked: DataFrame, *also: str) -> DataFrame:
    """Accepted messages with categories replaced by codes, and the columns ``also``; the other side's columns are null."""
    acc = checked.where(F.col("reason").isNull())
    accident = F.col("side") == "accident"

    def when_acc(c):
        return F.when(accident, c)

    def when_road(c):
        return F.when(~accident, c)

    return acc.select(
        "topic", "partition", "offset", "key_text", "side", "ts",
        when_acc(F.col("first_crash_type__code")).alias("first_crash_type"),
        *[when_acc(F.col(n)).alias(n) for n in ACCIDENT_NUMBERS],
        when_acc(F.col("crash_type__code")).alias("label"),
        *[when_road(F.col(f"{n}__code")).alias(n) for n in ROAD_FIELDS], *also)


def encode(spark: SparkSession, source: str) -> DataFrame:
    """Accepted crash messages with vocabulary codes in place of category text."""
    return encoded_rows(checked_feed(spark, source)).drop("ts")


def usable_messages(checked: DataFrame) -> DataFrame:
    """Accepted messages, and those rejected only because the vocabulary lacks a value of theirs; ``reason`` is null in all."""
    texts = F.when(F.col("side") == "accident", _all([F.col(c).isNotNull() for c in ACCIDENT_TEXT])) \
        .otherwise(_all([F.col(c).isNotNull() for c in ROAD_FIELDS]))
    label_ok = ~F.col("__label_present") | F.col("crash_type__code").isNotNull()
    usable = F.col("reason").isNull() | ((F.col("reason") == "unknown_value") & texts & label_ok)
    return checked.where(usable).select("key_text", "side", "ts", *MESSAGE_ID, *PAYLOAD_FIELDS, F.lit(None).cast("string").alias("reason"))


def vocabulary_on(stored: DataFrame, day=None) -> DataFrame:
    """The version of a growing vocabulary that was in force at the end of a UTC day; without a day, the first version."""
    first = F.col("since").isNull()
    return stored.where(first if day is None else first | (F.col("since") <= F.lit(day)))


def grow_vocabulary(first: DataFrame, log: DataFrame, folder: str) -> DataFrame:
    """Let the vocabulary ``first`` grow with a crash log; the final entries, with the number of messages holding each.

    ``folder`` gets two tables: ``vocabulary``, whose versions ``vocabulary_on``
    reads, and ``messages``, all usable messages with the codes of the final
    version.  Codes never change, so a model fitted on an earlier version reads them rightly.
    """
    spark = log.sparkSession
    usable = materialize(usable_messages(checked_messages(log, first)))

    def values(fields):
        return F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in fields])

    held = usable.select(utc_day("ts").alias("day"), F.inline(F.when(F.col("side") == "accident", values(ACCIDENT_TEXT)).otherwise(values(ROAD_FIELDS))))
    seen = materialize(held.groupBy("column_name", "value").agg(F.min("day").alias("since"), F.count(F.lit(1)).alias("messages")))
    known = first.where(F.col("column_name") != "crash_type")
    entries = known.withColumn("since", F.lit(None).cast("date")).unionByName(new_vocabulary_entries(known, seen.drop("messages")))
    entries.write.parquet(f"{folder}/vocabulary")
    final = spark.read.parquet(f"{folder}/vocabulary")
    labels = first.where(F.col("column_name") == "crash_type")
    encoded_rows(with_codes(usable, final.drop("since").unionByName(labels))).write.parquet(f"{folder}/messages")
    return final.join(seen.drop("since"), ["column_name", "value"], "left").fillna(0, ["messages"])


def vocabulary_growth(spark: SparkSession, source: str) -> DataFrame:
    """The crash vocabulary grown with the message log: each value's code, the day that brought it, and its messages."""
    folder = run_folder(spark, "growing_vocabulary")
    return grow_vocabulary(vocabulary_table(spark, source), crash_feed(spark, source), folder).select(
        "column_name", "value", "code", "since", "messages")


def accepted_messages(spark: SparkSession, source: str) -> DataFrame:
    """Keys, times and positions of accepted messages, stored because pairing reads them more than once."""
    acc = checked_feed(spark, source).where(F.col("reason").isNull())
    return materialize(acc.select("key_text", "side", "ts", *MESSAGE_ID))


def accepted_marks(spark: SparkSession, source: str) -> DataFrame:
    return pairing.mark_pairs(accepted_messages(spark, source), PAIR_TTL_SECONDS)


def batch_pair(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of accident and road messages of one key within 60 seconds, as the streaming pairer makes them."""
    return pairing.pairs(accepted_marks(spark, source))


def expired(spark: SparkSession, source: str) -> DataFrame:
    """Accepted messages that found no partner: replaced, expired or still open."""
    messages = accepted_messages(spark, source)
    return pairing.unpaired(pairing.mark_pairs(messages, PAIR_TTL_SECONDS), messages.select(F.max("ts")).scalar(), PAIR_TTL_SECONDS)


PAIR_SCHEMA = ("key_text string, accident_partition int, accident_offset bigint, accident_ts timestamp, "
               "road_partition int, road_offset bigint, road_ts timestamp, "
               + ", ".join(f"{c} int" for c in [*FEATURES, "label"]))


def paired_rows(encoded: DataFrame, ttl_seconds: int = PAIR_TTL_SECONDS) -> DataFrame:
    """Pairs of encoded crash messages: both messages' positions and times, the features and the label."""
    found = pairing.pairs(pairing.mark_pairs(encoded, ttl_seconds))
    acc = encoded.where(F.col("side") == "accident").select(
        F.col("partition").alias("accident_partition"), F.col("offset").alias("accident_offset"),
        *ACCIDENT_TEXT, *ACCIDENT_NUMBERS, "label")
    road = encoded.where(F.col("side") == "road").select(
        F.col("partition").alias("road_partition"), F.col("offset").alias("road_offset"), *ROAD_FIELDS)
    joined = (found.join(acc, ["accident_partition", "accident_offset"])
              .join(road, ["road_partition", "road_offset"]))
    return joined.select(*found.columns, *FEATURES, "label")


def enrich_pairs(encoded: DataFrame, ttl_seconds: int = PAIR_TTL_SECONDS) -> DataFrame:
    """Paired, encoded crash messages as feature-and-label rows keyed by the accident message."""
    return paired_rows(encoded, ttl_seconds).select("key_text", "accident_partition", "accident_offset", *FEATURES, "label")


def stream_enrich_batch(spark: SparkSession, source: str) -> DataFrame:
    """Batch form of the enrichment stream: one feature-and-label row per pair."""
    return enrich_pairs(materialize(encoded_rows(checked_feed(spark, source))))


SIDE_FIELDS = {"accident": [*ACCIDENT_TEXT, *ACCIDENT_NUMBERS, "crash_type"], "road": ROAD_FIELDS}


def by_side(accepted: DataFrame) -> DataFrame:
    """Each message as a struct of its time, position and side's fields, in the column of its side; the other column is null."""
    return accepted.select("key_text", *[F.when(F.col("side") == side, F.struct("ts", *MESSAGE_ID, *fields)).alias(side)
                                         for side, fields in SIDE_FIELDS.items()])


def newest_messages(sides: DataFrame) -> DataFrame:
    """The newest message of each side per key, by time, topic, partition and offset; may be applied to its own results."""
    return sides.groupBy("key_text").agg(*[F.max(side).alias(side) for side in SIDE_FIELDS])


def current_crashes(newest: DataFrame) -> DataFrame:
    """One row per key from the newest messages of each ``batch``: each side's time and fields, null where the side has none."""
    # Keys repeat only between batches, so a single one is read as it is.
    if newest.select("batch").distinct().count() > 1:
        newest = newest_messages(newest)
    return newest.select("key_text", *[
        c for side, fields in SIDE_FIELDS.items() for c in (F.col(f"{side}.ts").alias(f"{side}_ts"), *[F.col(f"{side}.{f}") for f in fields])])


def crash_feed_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """What became of each crash in the message log: its messages, rejects and pairs, and where it was lost.

    Messages whose key is no crash's number are kept in a table of the run's folder.
    """
    log = materialize(checked_feed(spark, source).select("key_text", "side", "ts", *MESSAGE_ID, "reason"))
    accident, accepted = F.col("side") == "accident", F.col("reason").isNull()
    counts = log.where(F.col("key_text").isNotNull()).groupBy("key_text").agg(
        F.count_if(accident).alias("accident_messages"), F.count_if(~accident).alias("road_messages"),
        F.count_if(~accepted).alias("rejected"), F.count_if(accident & accepted).alias("__accident"), F.count_if(~accident & accepted).alias("__road"))
    paired = (pairing.pairs(pairing.mark_pairs(log.where(accepted).drop("reason"), PAIR_TTL_SECONDS))
              .groupBy("key_text").agg(F.count(F.lit(1)).alias("pairs")))
    ids = read_table(spark, source, "crashes").select("crash_id").distinct().withColumn("key_text", F.col("crash_id").cast("string"))
    log.join(ids, "key_text", "left_anti").write.parquet(run_folder(spark, "messages_without_crash"))
    found = ids.join(counts.join(paired, "key_text", "left"), "key_text", "left").fillna(0)
    outcome = (F.when(F.col("pairs") > 0, "paired")
               .when(F.col("accident_messages") + F.col("road_messages") == 0, "not_sent")
               .when((F.col("accident_messages") == 0) | (F.col("road_messages") == 0), "one_side")
               .when((F.col("__accident") == 0) | (F.col("__road") == 0), "rejected").otherwise("unpaired"))
    return found.select("crash_id", "accident_messages", "road_messages", "rejected", "pairs", outcome.alias("outcome"))


def crash_classify(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Test scores of a logistic model of the crash type, learned from what is known at once about each crash."""
    rows, vocab = read_table(spark, source, "crashes").select("crash_id", *PAYLOAD_FIELDS).dropDuplicates(["crash_id"]), vocabulary_table(spark, source)
    small = vocab.count() <= LOOKUP_ROWS
    for name in CODED_COLUMNS:
        codes = vocab.where(F.col("column_name") == name).select(F.col("value").alias(name), F.col("code").alias(f"{name}__code"))
        rows = rows.join(F.broadcast(codes) if small else codes, name).drop(name).withColumnRenamed(f"{name}__code", name)
    rows = rows.withColumnRenamed("crash_type", "label").na.drop()
    cases = materialize(seeded_split(rows, "crash_id", 0.2, seed).select("split", *FEATURES, "label"))
    train, test = (cases.where(F.col("split") == part) for part in ("train", "test"))
    *weights, intercept = (float(w) for w in logistic.fit_table(train, FEATURES, "label"))
    score = reduce(lambda total, term: total + term, [F.col(c) * w for c, w in zip(FEATURES, weights)], F.lit(intercept))
    n, positive = train.agg(F.count(F.lit(1)), F.sum("label")).first()
    majority = int(2 * (positive or 0) > n)
    cells = evaluation.confusion_counts(test.select("label", (score > 0).cast("int").alias("prediction")))
    scores = evaluation.summary_metrics(cells)
    of_majority = cells.select(F.sum(F.when(F.col("true_class") == majority, F.col("n")).otherwise(0)) / F.sum("n")).scalar()
    return scores.select(
        (F.col("rows") + n).alias("cases"), F.lit(n).cast("bigint").alias("cases_train"), F.col("rows").alias("cases_test"), "accuracy",
        F.col("macro_precision").alias("precision"), F.col("macro_recall").alias("recall"), F.col("macro_f1").alias("f1"),
        of_majority.alias("majority_accuracy"))


def lateness_of(log: DataFrame) -> DataFrame:
    """Per topic and partition: how far message times run behind the newest earlier message.

    A message is late by (largest time among earlier offsets of its partition)
    minus its own time, or 0.  The largest lateness is the smallest watermark
    delay under which a stream applies every message in time order.
    """
    stamped = log.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("__us"))
    marked = running_max_before(stamped, ["offset"], "__us", ["topic", "partition"], "__newest")
    late = F.greatest(F.col("__newest") - F.col("__us"), F.lit(0)) / 1_000_000.0
    return (marked.withColumn("__late", late).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("__late") > 0, 1)).alias("late_messages"),
                 F.max("__late").alias("max_late_seconds"),
                 F.percentile_approx("__late", 0.99, 10_000).alias("p99_late_seconds")))


# Upper bounds (seconds) of the gap classes reported by the pair-gap job; the last class is open.
GAP_BOUNDS = [60, 300, 3600, 86400]


def crash_feed_pair_gaps(spark: SparkSession, source: str) -> DataFrame:
    """How long after a message of one side the next message of the same key arrives from the other side.

    Over accepted crash messages in pairing order, every message whose
    previous message (same key) is of the other side gives one gap.  One row
    per gap class (up to 60 s, 5 min, 1 h, 1 day, longer): gaps, and the
    share of all gaps at most the class's upper bound.  The first class is
    what the 60-second pairing can join.
    """
    marked = accepted_marks(spark, source)
    gaps = marked.where(F.col("prev_side").isNotNull() & (F.col("prev_side") != F.col("side"))).select(
        ((F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1_000_000.0).alias("gap"))
    bounds = F.array(*[F.lit(float(b)) for b in GAP_BOUNDS])
    cls = F.size(F.filter(bounds, lambda b: b < F.col("gap")))
    counted = gaps.groupBy(cls.alias("gap_class")).agg(F.count(F.lit(1)).alias("gaps"))
    labels = F.array(*[F.lit(f"<= {b} s") for b in GAP_BOUNDS], F.lit(f"> {GAP_BOUNDS[-1]} s"))
    grid = spark.range(len(GAP_BOUNDS) + 1).select(F.col("id").cast("int").alias("gap_class"))
    total = counted.select(F.sum("gaps")).scalar()
    w = Window.orderBy("gap_class").rowsBetween(Window.unboundedPreceding, 0)
    # The grid has one row per gap class (five), so the ordered window is over five rows.
    out = grid.join(counted, "gap_class", "left").fillna(0, ["gaps"])
    return out.select("gap_class", F.element_at(labels, F.col("gap_class") + 1).alias("gap_range"),
                      F.col("gaps").cast("bigint").alias("gaps"),
                      (F.sum("gaps").over(w) / total).alias("cumulative_share"))


def crash_feed_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Lateness of producer timestamps per crash topic and partition, to size the stream's allowance."""
    return lateness_of(crash_feed(spark, source))


# ------------------------------------------------------------ processed topic

def feature_feed(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "feature_feed")


def decode_features(log: DataFrame) -> DataFrame:
    """The 13 features and label of each processed message, with a status saying if it can train."""
    v = J.parse_json_bytes(F.col("value"))
    staged = spread(log).select("partition", "offset", F.col("key").cast("string").alias("key_text"),
                        F.col("timestamp").alias("ts"), v.alias("__v"))
    j = F.col("__v")
    staged = staged.select("*", J.is_object(j).alias("__object"), J.field_of(j, "features").alias("__feats"),
                           J.field_of(j, "label").alias("__label"))
    feats_ok = F.col("__object") & J.is_object(F.col("__feats"))
    staged = staged.select("*", feats_ok.alias("__feats_ok"),
                           *[F.when(feats_ok, J.int_of(J.field_of(F.col("__feats"), n))).alias(n) for n in FEATURES],
                           J.int_of(F.col("__label")).alias("__label_int"))
    label_int = F.col("__label_int")
    status = (F.when(~F.col("__object"), "bad_json")
              .when(~F.col("__feats_ok"), "no_features")
              .when(~_all([F.col(n).isNotNull() for n in FEATURES]), "missing_feature")
              .when(F.col("__label").isNull() | J.null_variant(F.col("__label")), "no_label")
              .when(~(label_int.isNotNull() & label_int.isin(0, 1)), "bad_label")
              .otherwise("ok"))
    return staged.select("partition", "offset", "key_text", "ts", *FEATURES,
                         F.when(status == "ok", label_int).alias("label"), status.alias("status"))


def feature_decode(spark: SparkSession, source: str) -> DataFrame:
    return decode_features(feature_feed(spark, source))


def numbered_training_rows(decoded: DataFrame) -> DataFrame:
    """Accepted messages numbered seq = 1..N by time, partition, offset."""
    ok = decoded.where(F.col("status") == "ok").select("ts", "partition", "offset", *FEATURES, "label")
    return sequence_numbers(ok, ["ts", "partition", "offset"], "seq", start=1)


def decoded_features(spark: SparkSession, source: str) -> DataFrame:
    """The decoded processed log, ready to be filtered on ``status``."""
    return computed_once(feature_decode(spark, source))


def training_rows(spark: SparkSession, source: str) -> DataFrame:
    """Accepted processed messages numbered in time order; the order is stored, so it can be read again."""
    return numbered_training_rows(decoded_features(spark, source))


def count_window(spark: SparkSession, source: str) -> DataFrame:
    """Each accepted message's window of the last 100 accepted messages."""
    return windows.count_windows(training_rows(spark, source), WINDOW_SIZE)


def cumulative_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Running in-sample metrics over all count windows with previous-label stand-in predictions."""
    rows = training_rows(spark, source)
    return windows.cumulative_metrics(windows.previous_label_predictions(rows), WINDOW_SIZE)


def rolling_refit(spark: SparkSession, source: str) -> DataFrame:
    """In-sample confusion counts of the logistic model refitted on every two-class window."""
    return windows.rolling_refit(training_rows(spark, source), FEATURES, WINDOW_SIZE)


def next_message_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Per day, how well the rolling model predicts the message after its window, next to always guessing the window's majority.

    A redelivered message, equal in key and value to an earlier accepted one, is no test of the model.
    """
    rows = materialize(training_rows(spark, source).select("seq", "partition", "offset", "ts", *FEATURES, "label"))
    content = feature_feed(spark, source).select("partition", "offset", F.struct(F.sha2("key", 256), F.sha2("value", 256)).alias("content"))
    first = (rows.select("seq", "partition", "offset").join(content, ["partition", "offset"])
             .groupBy("content").agg(F.min("seq").alias("seq")).select("seq"))
    tested = windows.next_row_predictions(rows, FEATURES, WINDOW_SIZE).join(first, "seq").join(rows.select("seq", "ts", "label"), "seq")
    y, p = F.col("label"), F.col("prediction")
    cells = [F.count_if((y == a) & (p == b)).alias(name) for name, a, b in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))]
    return tested.groupBy(utc_day("ts").alias("day")).agg(
        *cells, F.avg((y == p).cast("double")).alias("accuracy"), F.avg((y == F.col("majority")).cast("double")).alias("majority_accuracy"))


def rolling_metrics(rows: DataFrame) -> DataFrame:
    """Cumulative metrics after each refit: running totals of the per-window confusion counts."""
    fits = windows.rolling_refit(rows, FEATURES, WINDOW_SIZE)
    totals = windows.running_sums(fits, ["seq"], windows.CELLS)
    return windows.metrics_from_totals(totals.select("seq", *[F.col(c + "_cum").alias(c) for c in windows.CELLS]))


def stream_train_batch(spark: SparkSession, source: str) -> DataFrame:
    """Batch form of the training stream: metrics after every fit."""
    return rolling_metrics(training_rows(spark, source))


def logistic_fit(spark: SparkSession, source: str) -> DataFrame:
    """Coefficients of the L2 logistic model fitted on every accepted processed message."""
    # Each step of the fit reads the accepted rows' features and labels.
    rows = materialize(decoded_features(spark, source).where(F.col("status") == "ok").select(*FEATURES, "label"))
    theta = logistic.fit_table(rows, FEATURES, "label")
    terms = FEATURES + ["intercept"]
    return spark.createDataFrame([(t, float(c)) for t, c in zip(terms, theta)], "term string, coefficient double")
