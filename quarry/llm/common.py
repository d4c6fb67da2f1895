"""What several corpus operators need: the definition of a word and stored intermediates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import run_folder
from quarry.shipping import ship_package

#: White space between words: the space and the control characters tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def utf8(text: str | None) -> bytes:
    """The bytes of a text inside a task; a missing text is empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def portions(texts: Iterable[bytes], most_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """Neighbouring texts in lists that end once they have ``most_bytes``, to work on many short texts at once."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= most_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


def word_array(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` without an object for each, and how many each text has."""
    data = b" ".join(texts)
    inside = np.frombuffer(b" " + data + b" ", np.uint8)
    inside = (inside != 32) & (inside - np.uint8(9) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])  # starts and ends in turn
    ends = np.append(0, np.cumsum(edges[1::2] - edges[::2])).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data.translate(None, BLANKS))])
    return words, np.diff(np.searchsorted(edges[::2], np.cumsum([0, *(len(t) + 1 for t in texts)])))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    For results that later steps read more than once: the files outlive a lost
    executor, keep their columns apart so that readers open only what they
    need, and tell the planner their size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_map(df: DataFrame, function, schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` with this package's code sent along with the tasks."""
    ship_package()
    return df.mapInArrow(function, schema)


def with_word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``df`` and ``words``, the number of words in ``text``; a null text has none."""
    kept = [f for f in df.schema.fields if f.name not in (text, "words")]
    names = [f.name for f in kept]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [n for texts in portions(utf8(t.as_py()) for t in batch.column(len(names))) for n in word_array(texts)[1].tolist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], names=[*names, "words"])

    return arrow_map(df.select(*[F.col(f"`{n}`") for n in names], text), work, T.StructType([*kept, T.StructField("words", T.LongType())]))
