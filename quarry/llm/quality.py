"""Quality rules for texts: plain counts, and divergence from what the language looks like.

The corpus itself gives each language's reference: how often its texts use each
class of character, and each of its most common words.  A text is compared with
its language's reference by the Jensen-Shannon distance of both histograms, 0
for equal and 1 for disjoint ones.  Lists of rare words, shouting and symbol
noise lie far from any reference.  Short texts have uneven histograms by
chance, so a guard leaves them to the plain rules.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import BLANKS, arrow_map, portions, stored, utf8, word_array

SYMBOLS = b"#*$%&|<>"
#: Bytes that begin no character of a word: blanks, and those that continue a character in UTF-8.
NO_CHARACTER = BLANKS + bytes(range(0x80, 0xC0))
WINDOW_WORDS = 5
#: An odd number that mixes the hashes of neighbouring words.
HASH_FACTOR = np.int64(0x1E3779B97F4A7C15)

#: Characters by class: a-z, A-Z, digits, spaces, line breaks, punctuation, other ASCII, all others.
CLASSES = 8
_CLASS = np.full(256, 7, np.uint8)
_CLASS[:128] = 6
for _number, _characters in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ",
                                       b"\t\n\x0b\x0c\r", b".,;:'\"!?()-"]):
    _CLASS[list(_characters)] = _number

PUNCTUATION = b".,;:'\"!?()"
#: Bytes of text whose words are counted at once.
COUNTED_BYTES = 1 << 24
#: References that a task holds at a time, about; texts are compared with more of them in several passes.
LANGUAGES_HELD = 2_000

STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "class_distance double, word_distance double")


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules."""

    least_words: int = 10
    #: Largest share, in per cent, of words inside five-word windows that the text repeats.
    most_repeated: int = 20
    #: Texts of fewer words aren't compared with references.
    guard_words: int = 50
    most_class_distance: float = 0.32
    most_word_distance: float = 0.5
    common_words: int = 100
    #: A language needs this many words for a reference of its own, however large the corpus is.
    least_reference_words: int = 5_000


# ---- plain counts ------------------------------------------------------------------------------

def repeated_words(words: pa.Array, text: np.ndarray) -> np.ndarray:
    """Numbers of the words that lie in a five-word window which occurs at least twice in their text.

    ``text`` tells which text each word belongs to.  Only windows that share a
    hash with another one are compared word by word.
    """
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return np.zeros(0, np.int64)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    hashes = text[:n]
    for k in range(WINDOW_WORDS):
        hashes = hashes * HASH_FACTOR + codes[k : n + k]
    at = np.flatnonzero(text[:n] == text[WINDOW_WORDS - 1 :])
    hashes = hashes[at]
    ordered = np.sort(hashes)
    at = at[np.isin(hashes, ordered[1:][ordered[1:] == ordered[:-1]])]
    windows = list(zip(text[at].tolist(), *(codes[at + k].tolist() for k in range(WINDOW_WORDS))))
    times = Counter(windows)
    at = at[np.array([times[window] > 1 for window in windows], bool)]
    inside = np.zeros(len(words), bool)
    for k in range(WINDOW_WORDS):
        inside[at + k] = True
    return np.flatnonzero(inside)


def plain_counts(texts: list[bytes]) -> np.ndarray:
    """For each text: words, their code points, symbols, repeated lines and repeated words."""
    words, n_words = word_array(texts)
    text = np.repeat(np.arange(len(texts)), n_words)
    repeated = np.bincount(text[repeated_words(words, text)], minlength=len(texts))
    rows = []
    for data in texts:
        lines = [line for line in data.split(b"\n") if line.strip(BLANKS)] if b"\n" in data else []
        rows.append((len(data.translate(None, NO_CHARACTER)), len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines))))
    return np.column_stack([n_words, np.array(rows, np.int64), repeated])


# ---- references --------------------------------------------------------------------------------

def class_counts(data: bytes) -> np.ndarray:
    return np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=CLASSES)


def plain(data: bytes) -> bytes:
    """A text as the references count its words: A-Z in lower case, without punctuation."""
    return data.lower().translate(None, PUNCTUATION)


#: Shares of character classes, common words' places, and their shares with all other words last.
Reference = tuple[np.ndarray, dict[bytes, int], np.ndarray]


def references(documents: DataFrame, rules: Rules = Rules()) -> Iterator[dict[str, Reference]]:
    """The reference of each language that has enough words, in groups of about ``LANGUAGES_HELD`` languages.

    Counts cover every text with a language.  There is at least one group, which may be empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = defaultdict(list)
            for k, lang in enumerate(batch.column(0).to_pylist()):
                rows[lang].append(k)
            texts = batch.column(1)
            for lang, own in ((lang, own) for lang, mine in rows.items() for own in portions((utf8(texts[k].as_py()) for k in mine), COUNTED_BYTES)):
                classes = sum(map(class_counts, own))
                words = word_array([plain(data) for data in own])[0].value_counts()
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(pa.scalar(lang, pa.string()), CLASSES + len(words)),
                    pa.concat_arrays([pa.nulls(CLASSES, pa.binary()), words.field("values")]),
                    pa.concat_arrays([pa.array(classes, pa.int64()), words.field("counts")]),
                    pa.concat_arrays([pa.array(range(CLASSES), pa.int32()), pa.nulls(len(words), pa.int32())])], names=["lang", "word", "n", "class"])

    counted = stored(arrow_map(documents.where("lang IS NOT NULL").select("lang", "text"), count, "lang string, word binary, n bigint, class int")
                     .groupBy("lang", "word", "class").agg(F.sum("n").alias("n")), "language-counts")
    totals = stored(counted.where("word IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("total"))
                    .where(F.col("total") >= max(rules.least_reference_words, 1)), "language-totals")
    groups = max(-(-totals.count() // LANGUAGES_HELD), 1)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    for group in range(groups):
        large = totals.where(F.pmod(F.xxhash64("lang"), F.lit(groups)) == group)
        mine = counted.join(F.broadcast(large.select("lang")), "lang", "left_semi")
        common = mine.where("word IS NOT NULL").withColumn("rank", rank).where(F.col("rank") <= rules.common_words)

        total = {r["lang"]: r["total"] for r in large.collect()}
        found = {lang: (np.zeros(CLASSES), {}, []) for lang in total}
        for r in mine.where("class IS NOT NULL").collect():
            found[r["lang"]][0][r["class"]] = r["n"]
        for r in common.orderBy("lang", "rank").collect():
            found[r["lang"]][1][bytes(r["word"])] = r["rank"] - 1
            found[r["lang"]][2].append(r["n"])
        yield {lang: (c / max(c.sum(), 1), places, np.array([*n, total[lang] - sum(n)]) / total[lang]) for lang, (c, places, n) in found.items()}


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What each place of two distributions adds to their Jensen-Shannon divergence."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        return sum(np.where(x > 0, x * np.log2(x / middle), 0) for x in (p, q)) / 2


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of two distributions, or of each row of ``p`` from ``q``, from 0 to 1."""
    return np.sqrt(np.clip(divergence(p, q).sum(axis=-1), 0, 1))


def all_distances(texts: list[bytes], reference: Reference) -> list[tuple[float, float]]:
    """Distances of texts that have words from a language, by character classes and by common words."""
    classes, places, shares = reference
    own = np.array([class_counts(data) for data in texts])
    words, n_words = word_array([plain(data) for data in texts])
    place = pc.index_in(words, value_set=pa.array(list(places), pa.binary())).fill_null(len(places)).to_numpy()
    found = np.bincount(np.repeat(np.arange(len(texts)) * len(shares), n_words) + place, minlength=len(texts) * len(shares)).reshape(len(texts), -1)
    found[n_words == 0, -1] = 1  # nothing but punctuation counts as another word
    return list(zip(jensen_shannon(own / own.sum(axis=1, keepdims=True), classes).tolist(),
                    jensen_shannon(found / found.sum(axis=1, keepdims=True), shares).tolist()))


def distances(data: bytes, reference: Reference) -> tuple[float, float]:
    """``all_distances`` of one text."""
    return all_distances([data], reference)[0]


class Languages:
    """References by language, and the nearest one to a text, found by the words that both have."""

    def __init__(self, known: dict[str, Reference]):
        self.known = known

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, dict[bytes, tuple[list[int], list[float]]]]:
        """Class shares and shares of other words by language, and which languages have a word in common use, how often."""
        holders: dict[bytes, tuple[list[int], list[float]]] = {}
        for k, (_, places, shares) in enumerate(self.known.values()):
            for word, place in places.items():
                langs, held = holders.setdefault(word, ([], []))
                langs.append(k)
                held.append(float(shares[place]))
        return np.array([r[0] for r in self.known.values()]), np.array([r[2][-1] for r in self.known.values()]), holders

    def nearest(self, data: bytes) -> Reference:
        """The reference with the smallest sum of both distances."""
        classes, others, holders = self._table
        own = class_counts(data)
        words = plain(data).split() or [b""]
        langs, shares, found = [], [], []
        for word, n in Counter(words).items():
            if word in holders:
                langs += holders[word][0]
                shares += holders[word][1]
                found += [n / len(words)] * len(holders[word][0])
        total = lambda values: np.bincount(np.array(langs, np.int64), values, len(others))
        shares, found = np.array(shares), np.array(found)
        # A common word that the text lacks adds half its share.
        by_words = total(divergence(found, shares)) + (1 - others - total(shares)) / 2 + divergence(1 - total(found), others)
        by_classes = divergence(own / own.sum(), classes).sum(axis=1)
        return list(self.known.values())[int(np.argmin(sum(np.sqrt(np.clip(d, 0, 1)) for d in (by_classes, by_words))))]


# ---- the rules ---------------------------------------------------------------------------------

def judge(documents: DataFrame, rules: Rules = Rules(), keep_text: bool = False) -> DataFrame:
    """Add the counts, both distances, ``base_failed`` and ``kept`` to ``documents``, without ``text`` unless ``keep_text``.

    ``documents`` has ``text`` and ``lang``.  A text fails the plain rules if it
    has too few words or repeats too many.  Of the others, those long enough
    are dropped if either distance from their language exceeds its limit; a
    text whose language is missing or has no reference is held against the nearest one.  Distances
    are null where the guard or a missing reference leaves a text out.  A null
    text has no words.  Repeated rows are judged alike.  Input columns named
    like an output column are replaced.
    """
    own = {part.split()[0] for part in STATISTICS.split(", ")} | {"base_failed", "kept"}
    kept = [f for f in documents.schema.fields if f.name not in own and (keep_text or f.name != "text")]
    names = [f.name for f in kept]
    # Sent along: the language, and the distances from the references of earlier passes.
    lang_at = len(kept)
    text_at = names.index("text") if keep_text else lang_at + 3
    measured = documents.select(*[F.col(f"`{n}`") for n in names], F.col("lang").alias("__lang"), F.lit(None).cast("double").alias("__class"),
                                F.lit(None).cast("double").alias("__word"), *([] if keep_text else ["text"]))

    def far(texts: list[bytes], langs: list[str | None], languages: Languages, before: list[tuple]) -> list[tuple]:
        """Both distances of each text, given those found before."""
        found, own = list(before), defaultdict(list)
        for k, lang in enumerate(langs):
            if lang in languages.known:
                own[lang].append(k)
            elif lang not in every.value and languages.known:
                now = distances(texts[k], languages.nearest(texts[k]))
                found[k] = now if before[k][0] is None else min(before[k], now, key=sum)
        for lang, rows in own.items():
            for k, now in zip(rows, all_distances([texts[k] for k in rows], languages.known[lang])):
                found[k] = now
        return found

    def compare(known, last: bool):
        """A pass over the texts; the last one counts, too."""
        kinds = [*([pa.int64()] * 5 if last else []), pa.float64(), pa.float64()]

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            languages = Languages(known.value)
            for batch in batches:
                rows = []
                langs = batch.column(lang_at).to_pylist()
                before = list(zip(*(batch.column(lang_at + k).to_pylist() for k in (1, 2))))
                for texts in portions(utf8(value.as_py()) for value in batch.column(text_at)):
                    at = len(rows)
                    counts = plain_counts(texts).tolist() if last else [[n] for n in word_array(texts)[1].tolist()]
                    long = [k for k, (n, *_) in enumerate(counts) if n >= rules.guard_words]
                    found = [(None, None)] * len(texts)
                    for k, both in zip(long, far([texts[k] for k in long], [langs[at + k] for k in long], languages, [before[at + k] for k in long])):
                        found[k] = both
                    rows += [(*c, *f) for c, f in zip(counts, found)] if last else found
                columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)]
                if last:
                    yield pa.RecordBatch.from_arrays([*batch.columns[:lang_at], *columns], names=schema.names)
                else:
                    yield pa.RecordBatch.from_arrays([*batch.columns[: lang_at + 1], *columns, *batch.columns[lang_at + 3 :]],
                                                     names=batch.schema.names)

        return work

    schema = T.StructType([*kept, *T.StructType.fromDDL(STATISTICS)])
    # Plain data only: broadcasts don't take this package's classes along to workers that lack it.
    context, names_known, groups = documents.sparkSession.sparkContext, set(), []
    for group in references(documents, rules):
        names_known.update(group)
        groups.append(context.broadcast(group))
    every = context.broadcast(names_known)
    for known in groups[:-1]:
        measured = arrow_map(measured, compare(known, last=False), measured.schema)
    measured = arrow_map(measured, compare(groups[-1], last=True), schema)
    failed = (F.col("n_words") < rules.least_words) | (100 * F.col("n_repeat_words") > rules.most_repeated * F.col("n_words"))
    distant = ((F.coalesce("class_distance", F.lit(0.0)) > rules.most_class_distance)
               | (F.coalesce("word_distance", F.lit(0.0)) > rules.most_word_distance))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~distant)
