"""Time-bounded pairing of the two sides of a keyed message stream.

Rules, applied per key to messages in order of (time, topic, partition, offset):

1. a pending message more than ``ttl`` older than the new one is discarded
   (exactly ``ttl`` survives);
2. a pending message of the same side is replaced by the new one;
3. a pending message of the other side pairs with the new one and the key
   becomes empty; with nothing pending, the new message becomes pending.

At most one message is pending per key, and it is always the key's previous
message.  So a message pairs exactly when the previous message is of the other
side, within ``ttl``, and did not itself pair.  Call such a message a
*candidate*: in each unbroken run of candidates the 1st, 3rd, 5th... pair with
their predecessor.  That is a window computation, no loop needed; to keep a
key with very many messages from landing in one task, it is done per time
segment of a key and stitched together through per-segment summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["ts", "topic", "partition", "offset"]


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def mark_pairs(messages: DataFrame, ttl_seconds: int = 60, key: str = "key_text",
               segment_seconds: int = 60) -> DataFrame:
    """Add pairing marks to accepted messages (key, side, ts, topic, partition, offset, ...).

    Added columns: ``pairs_prev`` (this message pairs with the previous one),
    ``pairs_next`` (the next message pairs with this one), and the previous and
    next message's side, time, partition and offset.

    A key's messages are cut into time segments of ``segment_seconds``, so a
    key with very many messages is spread over many tasks.  Within a segment,
    rows are marked as if the segment started afresh; a small summary per
    segment (its first and last message, where its leading run of candidates
    breaks, the mark of its last message) is then scanned in order per key to
    find the mark each segment inherits, and only the leading run of a
    segment is corrected with it.
    """
    ttl = ttl_seconds * 1_000_000
    seg_us = segment_seconds * 1_000_000
    df = (messages.withColumn("__us", F.unix_micros(F.col("ts")))
          .withColumn("__seg", F.floor(F.col("__us") / seg_us)))
    w = Window.partitionBy(key, "__seg").orderBy(*ORDER)
    df = (df.withColumn("__k", F.row_number().over(w))
          .withColumn("__lp_side", F.lag("side").over(w)).withColumn("__lp_us", F.lag("__us").over(w))
          .withColumn("__lp_ts", F.lag("ts").over(w)).withColumn("__lp_partition", F.lag("partition").over(w))
          .withColumn("__lp_offset", F.lag("offset").over(w))
          .withColumn("__ln_side", F.lead("side").over(w)).withColumn("__ln_ts", F.lead("ts").over(w)))
    local_cand = (F.col("__lp_side").isNotNull() & (F.col("__lp_side") != F.col("side"))
                  & ((F.col("__us") - F.col("__lp_us")) <= ttl))
    df = df.withColumn("__lcand", local_cand)
    last_break = F.max(F.when(~F.col("__lcand"), F.col("__k"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("__lpairs", F.col("__lcand") & ((F.col("__k") - last_break) % 2 == 1))

    order = F.struct(*[F.col(c) for c in ORDER])
    row = F.struct("side", "__us", "ts", "partition", "offset", "__lpairs")
    segs = df.groupBy(key, "__seg").agg(
        F.count(F.lit(1)).alias("__size"), F.min_by(row, order).alias("__first"),
        F.max_by(row, order).alias("__last"),
        F.min(F.when(~F.col("__lcand") & (F.col("__k") > 1), F.col("__k"))).alias("__break"))
    ws = Window.partitionBy(key).orderBy("__seg")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    segs = segs.withColumn("__prev_last", F.lag("__last").over(ws))
    first, prev_last = F.col("__first"), F.col("__prev_last")
    c0 = (prev_last.isNotNull() & (prev_last.getField("side") != first.getField("side"))
          & ((first.getField("__us") - prev_last.getField("__us")) <= ttl))
    segs = segs.withColumn("__c0", c0).withColumn("__full", F.col("__c0") & F.col("__break").isNull())
    odd = F.when(F.col("__full"), F.col("__size") % 2).otherwise(0)
    segs = segs.withColumn("__cum_odd", F.sum(odd).over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    # Inherited mark: the exit mark of the last segment that did not run through
    # from its start, flipped once per odd-sized run-through segment since.
    const = ~F.col("__full")
    x_last = F.last(F.when(const, F.col("__last").getField("__lpairs")), ignorenulls=True).over(before)
    odd_at = F.last(F.when(const, F.col("__cum_odd")), ignorenulls=True).over(before)
    odd_prev = F.coalesce(F.sum(odd).over(before), F.lit(0))
    inherited = F.coalesce(x_last, F.lit(False)) != ((odd_prev - F.coalesce(odd_at, F.lit(0))) % 2 == 1)
    segs = segs.withColumn("__in", F.when(F.col("__prev_last").isNull(), F.lit(False)).otherwise(inherited))
    lead_run = F.when(F.col("__c0"), F.coalesce(F.col("__break") - 1, F.col("__size"))).otherwise(0)
    segs = segs.withColumn("__lead_run", lead_run)
    exit_mark = F.when(F.col("__full"), F.col("__in") != (F.col("__size") % 2 == 1)) \
        .otherwise(F.col("__last").getField("__lpairs"))
    segs = segs.withColumn("__exit", exit_mark)
    segs = (segs.withColumn("__next_first", F.lead("__first").over(ws))
            .withColumn("__next_c0", F.lead("__c0").over(ws)).withColumn("__next_in", F.lead("__in").over(ws)))
    info = segs.select(key, "__seg", "__size", "__prev_last", "__c0", "__in", "__lead_run",
                       "__next_first", "__next_c0", "__next_in")
    out = df.join(info, [key, "__seg"])
    in_lead = F.col("__k") <= F.col("__lead_run")
    pairs_prev = F.when(in_lead, (F.col("__k") % 2 == 1) != F.col("__in")).otherwise(F.col("__lpairs"))
    out = out.withColumn("pairs_prev", pairs_prev)
    is_first, is_last = F.col("__k") == 1, F.col("__k") == F.col("__size")
    pl = F.col("__prev_last")
    nf = F.col("__next_first")
    next_pairs_first = F.coalesce(F.col("__next_c0") & ~F.col("__next_in"), F.lit(False))
    out = out.withColumn("pairs_next", F.when(is_last, next_pairs_first)
                         .otherwise(F.coalesce(F.lead("pairs_prev").over(w), F.lit(False))))
    out = out.select(
        *messages.columns, "pairs_prev", "pairs_next",
        F.when(is_first, pl.getField("side")).otherwise(F.col("__lp_side")).alias("prev_side"),
        F.when(is_first, pl.getField("ts")).otherwise(F.col("__lp_ts")).alias("prev_ts"),
        F.when(is_first, pl.getField("partition")).otherwise(F.col("__lp_partition")).alias("prev_partition"),
        F.when(is_first, pl.getField("offset")).otherwise(F.col("__lp_offset")).alias("prev_offset"),
        F.when(is_last, nf.getField("side")).otherwise(F.col("__ln_side")).alias("next_side"),
        F.when(is_last, nf.getField("ts")).otherwise(F.col("__ln_ts")).alias("next_ts"))
    return out


def pairs(marked: DataFrame, key: str = "key_text") -> DataFrame:
    """One row per pair: key, the accident message's and the road message's position and time."""
    p = marked.where(F.col("pairs_prev"))
    acc_is_this = F.col("side") == "accident"

    def pick(this: str, prev: str) -> Column:
        return F.when(acc_is_this, F.col(this)).otherwise(F.col(prev))

    def other(this: str, prev: str) -> Column:
        return F.when(acc_is_this, F.col(prev)).otherwise(F.col(this))

    return p.select(
        F.col(key).alias("key_text"),
        pick("partition", "prev_partition").alias("accident_partition"),
        pick("offset", "prev_offset").alias("accident_offset"),
        pick("ts", "prev_ts").alias("accident_ts"),
        other("partition", "prev_partition").alias("road_partition"),
        other("offset", "prev_offset").alias("road_offset"),
        other("ts", "prev_ts").alias("road_ts"))


def unpaired(marked: DataFrame, latest: Column, ttl_seconds: int = 60, key: str = "key_text") -> DataFrame:
    """Messages in no pair, with why: 'replaced', 'expired' or still 'open' at the end of the input.

    'open' means no later message of the key arrived and ``latest``, the latest
    time in the whole input, is at most ``ttl`` after the message.
    """
    ttl = ttl_seconds * 1_000_000
    alone = marked.where(~F.col("pairs_prev") & ~F.col("pairs_next"))
    gap = _micros("next_ts") - _micros("ts")
    outcome = (F.when(F.col("next_ts").isNull(),
                      F.when(F.unix_micros(latest) - _micros("ts") <= ttl, "open").otherwise("expired"))
               .when(gap > ttl, "expired")
               .otherwise("replaced"))
    return alone.select("topic", "partition", "offset", F.col(key).alias("key_text"), outcome.alias("outcome"))
