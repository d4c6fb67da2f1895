"""Write pages as WARC archives, the same bytes in every run, and read archives back.

Pages are put in order of id and digest and dealt into shards of about equal size,
cut at the same pages in every run, however the ids are spread.  Each shard is written by one task, which starts
a new file when the compressed size of the last one reaches a limit and works
out all headers and digests itself.  A file is written under a temporary name
and renamed when complete; a table lists the files, and only listed files count.
A task that runs again writes the same files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import arrow_map, stored
from quarry.operators.ordering import running_sums

#: Payloads under this many bytes are always written out.
LEAST_REVISIT_BYTES = 100
#: A shard holds the archives' thousandth part, but at least and at most so many bytes of payload.
LEAST_SHARD_BYTES, MOST_SHARD_BYTES = 32 << 20, 4 << 30
#: A file ends when its compressed size reaches this part of a shard, so that a shard of ordinary pages fills several.
FILES_PER_SHARD = 16
#: Shards are looked up in two steps: the block of so many, then the shard in it.
SHARDS_AT_ONCE = 256

MANIFEST = "shard int, file string, records bigint, file_bytes bigint, sha256 string"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, intact boolean, payload binary")


# ---- one record --------------------------------------------------------------------------------

def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _member(headers: list[tuple[str, object]], block: bytes) -> bytes:
    """A record as a gzip member of its own, without a time stamp."""
    lines = [f"{name}: {value}" for name, value in [*headers, ("Content-Length", len(block))] if value is not None]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, date: str, revisit: bool, refers_to: int | None) -> bytes:
    digest = _sha256(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    return _member([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id, digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Refers-To", _record_id(refers_to, digest) if revisit else None),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{_sha256(block)}"),
        ("Page-ID", page_id),
        ("Refers-To-Page-ID", refers_to if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
    ], block)


# ---- writing -----------------------------------------------------------------------------------

class _Files:
    """The files of one shard, the last of them open."""

    def __init__(self, folder: str, shard: int, date: str, most: int):
        self.fs, self.root = pyarrow.fs.FileSystem.from_uri(folder)
        self.shard, self.date, self.most, self.number, self.out = shard, date, most, 0, None
        self.done: list[tuple] = []

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:05d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.root}/{self.name}.{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.records, self.digest = self.fs.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
            info = f"format: WARC File Format 1.1\r\nisPartOf: shard {self.shard}\r\n".encode()
            self._write(_member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", _record_id(None, self.name)), ("WARC-Date", self.date),
                                 ("WARC-Filename", self.name), ("Content-Type", "application/warc-fields")], info))
        self._write(record)
        self.records += 1
        if self.size >= self.most:
            self.close()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.size += len(data)

    def close(self) -> None:
        if self.out is None:
            return
        self.out.close()
        final = f"{self.root}/{self.name}"
        if self.fs.get_file_info(final).type == pyarrow.fs.FileType.NotFound:
            self.fs.move(self.temporary, final)
        else:  # another attempt at this task was first, with the same bytes
            self.fs.delete_file(self.temporary)
        self.done.append((self.shard, self.name, self.records, self.size, self.digest.hexdigest()))
        self.out, self.number = None, self.number + 1


def _place() -> Column:
    """``page_id`` and ``digest`` as text that sorts as they do, missing ids first."""
    number = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-1 << 63))), 16, "0")
    return F.concat(F.coalesce(number, F.lit("-")), F.hex("digest"))


def _shard_of(place: Column, starts: list[str]) -> Column:
    """The number of the last shard that starts at or before ``place``."""
    every, firsts = (F.split(F.lit(",".join(s)), ",") for s in (starts, starts[::SHARDS_AT_ONCE]))
    before = (F.size(F.filter(firsts, lambda start: start <= place)) - 1) * SHARDS_AT_ONCE
    block = F.slice(every, before + 1, F.lit(SHARDS_AT_ONCE))
    return before + F.size(F.filter(block, lambda start: start <= place)) - 1


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z",
                   shard_bytes: int | None = None, file_bytes: int | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the list of files.

    ``folder`` is a new folder on storage that all executors share.  Of pages
    with the same payload of at least 100 bytes, the one with the smallest id is
    written out and the others as revisits that refer to it; smaller payloads
    are always written out.  A null ``html`` is an empty payload.  Repeated rows
    get a record each.  A null ``page_id`` sorts first, and is written out when
    no other page has its payload.  No pages give no files.  Other columns are
    ignored.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    slim = stored(keyed.select("page_id", "digest", F.length("payload").cast("bigint").alias("size")), "page-digests")

    # A shard starts where the bytes before a page reach the next multiple of the shard size.
    total = slim.agg(F.sum("size")).first()[0] or 0
    shard_bytes = shard_bytes or min(max(total // 1000, LEAST_SHARD_BYTES), MOST_SHARD_BYTES)
    file_bytes = file_bytes or shard_bytes // FILES_PER_SHARD
    summed = running_sums(slim.groupBy("page_id", "digest").agg(F.sum(F.col("size") + 500).alias("bytes")), ["page_id", "digest"], ["bytes"])
    # At most a thousand of them, or one for every MOST_SHARD_BYTES.
    shard = F.floor((F.col("bytes_cum") - F.col("bytes")) / shard_bytes)
    starts = sorted(r["start"] for r in summed.groupBy(shard).agg(F.min(_place()).alias("start")).collect())

    firsts = (slim.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 AND refers_to IS NOT NULL"))
    revisits = (slim.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .select("page_id", "digest", "refers_to").distinct())

    # A revisit's note travels to the shard on its own and sorts just before its
    # page, so the payloads are shuffled once.
    rows = (keyed.select("page_id", "digest", F.lit(1).alias("kind"), "url", "payload", F.lit(None).cast("bigint").alias("refers_to"))
            .unionByName(revisits.select("page_id", "digest", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"),
                                         F.lit(None).cast("binary").alias("payload"), "refers_to"))
            .withColumn("shard", _shard_of(_place(), starts)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, note, done = None, None, []
        for batch in batches:
            for page_id, digest, kind, url, data, refers_to, shard in zip(*(batch.column(c) for c in range(7))):
                key = (page_id.as_py(), digest.as_py())
                if kind.as_py() == 0:
                    note = (key, refers_to.as_py())
                    continue
                if files is None or files.shard != shard.as_py():
                    if files:
                        files.close()
                        done += files.done
                    files = _Files(folder, shard.as_py(), date, file_bytes)
                revisit = note is not None and note[0] == key
                files.add(page_record(key[0], url.as_py(), data.as_py(), date, revisit, note[1] if revisit else None))
        if files:
            files.close()
            done += files.done
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["shard", "file", "records", "file_bytes", "sha256"])

    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)
    ordered = rows.repartitionById(max(1, len(starts)), "shard").sortWithinPartitions("shard", "page_id", "digest", "kind", "url")
    arrow_map(ordered, write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


# ---- reading -----------------------------------------------------------------------------------

def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, read one at a time."""
    archive = gzip.GzipFile(fileobj=stream)
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        archive.read(4)
        yield headers, block


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per page record of the files that the folder's manifest lists.

    Digest and size are those of the full payload: worked out anew for
    responses, where ``intact`` tells whether they agree with the headers, and
    taken from the headers for revisits.  ``payload`` is null for revisits, and
    for all records if ``payloads`` is false.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, held = [], 0
                with fs.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    for headers, block in records_of(stream):
                        if headers["warc-type"] == "warcinfo":
                            continue
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size = int(head.rpartition(b"Content-Length: ")[2])
                        digest = headers["warc-payload-digest"].removeprefix("sha256:")
                        response, intact = headers["warc-type"] == "response", True
                        if response:
                            found = _sha256(payload)
                            intact, size, digest = found == digest and len(payload) == size, len(payload), found
                        number = lambda name: int(headers[name]) if name in headers else None
                        kept = payload if response and payloads else None
                        rows.append((number("page-id"), headers.get("warc-target-uri"), headers["warc-type"],
                                     number("refers-to-page-id"), size, digest, intact, kept))
                        held += len(kept or b"")
                        if len(rows) >= 10_000 or held > 16 << 20:
                            yield _batch(rows, names)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return arrow_map(files.repartition(max(1, files.count())), read, RECORDS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
