"""Session construction and the shared work folder.

Jobs that write (tables, models, message logs, checkpoints) put their output
under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
names shared storage; it is read from the session and never overridden.  Only
when it is unset (a laptop or a test run) do we create a private folder and
register it as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Folder for everything the jobs write: the session's checkpoint directory.

    Read from ``spark.checkpoint.dir`` (or the directory already set on the
    context).  If neither is set, a single-machine run gets a private folder;
    on a cluster that is an error, since executors share no local folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, name: str, source: str) -> str:
    """A folder that stays the same for one job over one input (tables, model stores)."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{work_root(spark)}/store/{name}-{tag}"


def source_tag(source: str) -> str:
    """Short stable tag of an input location, for catalog names."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:8]


def materialize(df: DataFrame) -> DataFrame:
    """Compute a reused intermediate once and cut its lineage (a reliable checkpoint).

    Used for small derived tables (cell counts, vocabularies, numbered rows)
    that later steps read several times: without it every reference, and
    every action an operator runs internally, would recompute them from the
    base table.  The data is written under the checkpoint directory, shared
    storage on a cluster, so it survives the loss of an executor.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def computed_once(df: DataFrame) -> DataFrame:
    """Keep later filters above ``df``'s expressions.

    The optimizer otherwise copies a costly expression into a filter on its
    result and evaluates it twice.  Filters don't move below a generator, so
    the rows pass through one.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


#: Lookup tables are sent to every task up to this many rows.
LOOKUP_ROWS = 100_000


def lookup(df: DataFrame) -> DataFrame:
    """A small table that rows are looked up in: computed once, and broadcast if its size allows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= LOOKUP_ROWS else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's cores before CPU-heavy per-row work.

    A small input stored as one file is read by one task; parsing JSON in it
    would then use one core.  Large inputs already have at least as many
    partitions as cores and are left alone.  Streaming inputs are left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
