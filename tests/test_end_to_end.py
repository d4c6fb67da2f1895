"""The whole stream chain: published crashes -> pairs -> processed topic -> rolling metrics."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from quarry.plans import feeds
from quarry.sources.topics import read_log
from quarry.streaming import jobs


def test_chain_equals_batch_over_the_published_log(spark, small):
    folder = tempfile.mkdtemp(prefix="quarry-chain-")
    history = jobs.end_to_end_into(spark, small, folder).orderBy("seq").collect()

    # Batch view of the same published log: decode, check, pair, encode.
    log = read_log(spark, f"{folder}/crash_log", [feeds.ACCIDENT_TOPIC, feeds.ROAD_TOPIC])
    vocab = feeds.vocabulary_table(spark, small)
    enriched = feeds.enrich_pairs(feeds.encoded_rows(feeds.check_messages(feeds.decode_envelopes(log), vocab)))
    processed = read_log(spark, f"{folder}/processed_log", [feeds.PROCESSED_TOPIC])
    assert processed.count() == enriched.count() > 0
    keys = sorted(r[0] for r in processed.select(F.col("key").cast("string")).collect())
    assert keys == sorted(r.key_text for r in enriched.collect())

    # Training over the processed topic equals the batch rolling metrics over it.
    decoded = feeds.decode_features(processed)
    expected = feeds.rolling_metrics(feeds.numbered_training_rows(decoded)).orderBy("seq").collect()
    assert [(r.seq, r.samples, r.tn, r.fp, r.fn, r.tp) for r in history] == \
        [(r.seq, r.samples, r.tn, r.fp, r.fn, r.tp) for r in expected]
    assert all(r.tn + r.fp + r.fn + r.tp == r.samples for r in history)

    # The model page's snapshot is the last row.
    snapshot_dir = os.path.join(folder, "train", "latest")
    part = [f for f in os.listdir(snapshot_dir) if f.startswith("part-")][0]
    with open(os.path.join(snapshot_dir, part)) as fh:
        snapshot = json.loads(fh.read())
    last = history[-1]
    assert snapshot["samples"] == last.samples
    assert snapshot["confusion_matrix"] == [[last.tn, last.fp], [last.fn, last.tp]]
