"""Identify a text's language by the nearest of several centroids per language.

A text is a vector of hashed three-byte sequences, weighted by TF-IDF and
scaled to length 1.  Labelled texts of a language are clustered, so that
different kinds of text (prose, lists, mixed case) have centroids of their own.
A new text gets the language of the centroid with the largest cosine, and is
marked as rejected when it lies further away than that centroid's own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import arrow_map, utf8

GRAM_BYTES = 3
SLOTS = 4096
CENTROIDS = 4
#: Labelled texts per language that are clustered; document frequencies cover all labelled texts.
SAMPLE_TEXTS = 1000
UNKNOWN = "und"


#: ASCII characters other than letters separate words and tell nothing about the language.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """How often each slot's three-byte sequences occur in the words of the whole text, in lower case."""
    words = utf8(text.lower()).translate(_LETTERS).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=SLOTS)


def weighted(text: str, rarity: np.ndarray) -> np.ndarray:
    """The text's TF-IDF vector, of length 1 unless it is all zero."""
    vector = np.log1p(gram_counts(text)) * rarity
    return (vector / (np.linalg.norm(vector) or 1)).astype(np.float32)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length 1 and, for each, the smallest cosine that a vector of its cluster has.

    Starts from vectors that lie far from each other, so equal input gives equal centroids.
    """
    middle = vectors.mean(axis=0)
    centres = [vectors[int(np.argmax(vectors @ middle))]]
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[int(np.argmin((vectors @ np.array(centres).T).max(axis=1)))])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[nearest == n].sum(axis=0) if (nearest == n).any() else centres[n] for n in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosine = vectors @ centres.T
    nearest = cosine.argmax(axis=1)
    return centres, np.array([cosine[nearest == n, n].min() if (nearest == n).any() else 1.0 for n in range(len(centres))])


def fit(labelled: DataFrame, sample: int = SAMPLE_TEXTS, centroids: int = CENTROIDS) -> dict:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    At most ``sample`` different texts of each language are clustered, picked by
    hash.  Repeated rows count for how common letter sequences are, but are
    clustered once, so a language made of copies is learned like any other.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, texts = np.zeros(SLOTS, np.int64), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                slots += gram_counts(text.as_py()) > 0
                texts[lang] = texts.get(lang, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array([None] * SLOTS + list(texts), pa.string()), pa.array([*range(SLOTS), *([None] * len(texts))], pa.int32()),
                                          pa.array([*slots.tolist(), *texts.values()], pa.int64())], names=["lang", "slot", "n"])

    counts = arrow_map(labelled, frequencies, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).collect()
    texts = {r["lang"]: r["n"] for r in counts if r["slot"] is None}
    total, seen = sum(texts.values()), np.zeros(SLOTS)
    for r in counts:
        if r["slot"] is not None:
            seen[r["slot"]] = r["n"]
    rarity = np.log((1 + total) / (1 + seen)) + 0.1  # even a sequence found everywhere tells a little
    if not texts:
        return {"languages": [], "rarity": rarity}

    # Twice the expected share of the different texts by hash, then exactly ``sample`` at most: few texts are moved.
    distinct = {r["lang"]: r["count"] for r in labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    rate = F.element_at(F.create_map(*[F.lit(x) for lang, n in distinct.items() for x in (lang, 2.0 * sample / n)]), F.col("lang"))
    picked = (labelled.where(draw < rate).distinct().withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")))
              .where(F.col("rank") <= sample).select("lang", "text"))

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        centres, least = cluster(np.array([weighted(t, rarity) for t in rows["text"]]), centroids)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(centres.astype(float)), "least": least.astype(float)})

    learned = picked.groupBy("lang").applyInPandas(group, "lang string, centre array<double>, least double").orderBy("lang").collect()
    return {"languages": [r["lang"] for r in learned], "rarity": rarity, "least": np.array([r["least"] for r in learned]),
            "centres": np.array([r["centre"] for r in learned], np.float32)}


def identify(documents: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine with the nearest centroid, from 0 to 1; ties go to
    the first language in order.  A null text, one without a letter, and every
    text if nothing was learned, get ``und`` with score 0 and are rejected.
    Other columns stay, but for those named like an output column.
    """
    kept = [f for f in documents.schema.fields if f.name not in (text, "lang_pred", "score", "rejected")]
    known = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        letter, model = regex.compile(r"\p{L}"), known.value
        for batch in batches:
            rows = []
            for value in batch.column(len(kept)):
                found = value.as_py()
                if found is None or not model["languages"] or not letter.search(found):
                    rows.append((UNKNOWN, 0.0, True))
                    continue
                cosine = model["centres"] @ weighted(found, model["rarity"])
                best = int(cosine.argmax())
                rows.append((model["languages"][best], min(max(float(cosine[best]), 0.0), 1.0), bool(cosine[best] < model["least"][best])))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.float64(), pa.bool_())))],
                                             names=[*(f.name for f in kept), "lang_pred", "score", "rejected"])

    schema = T.StructType([*kept, *T.StructType.fromDDL("lang_pred string, score double, rejected boolean")])
    return arrow_map(documents.select(*[F.col(f"`{f.name}`") for f in kept], text), predict, schema)
