"""Tables at paths: Parquet inputs, CSV files, named catalog tables and clustered rewrites."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import running_sums
from quarry.session import lookup, materialize

def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = True, line_breaks: bool = True) -> DataFrame:
    """Read CSV files with a header row.

    Quoted fields may hold commas, quotes and line breaks, and leading or
    trailing spaces are kept.  Without a schema, column types are inferred.
    Fields with line breaks keep Spark from splitting a file, so one task reads
    it whole; where no field has any, ``line_breaks=False`` lets many tasks
    share a large file.
    """
    reader = (spark.read.option("header", True).option("multiLine", line_breaks)
              .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


#: Rows in one CSV file, at most.
CSV_FILE_ROWS = 200_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header row, keeping spaces and quoting where needed.

    Empty text is written as an empty field, so it reads back as null, the same
    as a missing value.  A file with line breaks in its fields is read by one
    task, so large tables go into many files of ``CSV_FILE_ROWS`` rows.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"').option("maxRecordsPerFile", CSV_FILE_ROWS)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("emptyValue", "").csv(path))


def widen_integral_types(df: DataFrame, like: T.StructType) -> DataFrame:
    """Widen inferred int columns to the long type of a reference schema.

    CSV inference picks the narrowest integral type that holds the values seen,
    so a key column that is ``bigint`` at the source reads back as ``int`` while
    its values are small.  Only int -> bigint is widened; nothing else changes.
    """
    wanted = {f.name: f.dataType for f in like.fields}
    cols = []
    for field in df.schema.fields:
        target = wanted.get(field.name)
        if isinstance(field.dataType, T.IntegerType) and isinstance(target, T.LongType):
            cols.append(F.col(field.name).cast("bigint").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def save_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
               partition_by: list[str] | None = None) -> None:
    """Write a table at a path under a save mode, optionally one folder per partition value."""
    if partition_by:
        # Few files per folder: a value's rows are gathered, and large groups split again at run time.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def load_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read a table's current contents from a path."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def load_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   partitioned: bool = False) -> None:
    """Name an existing location in the catalog; a name that exists leads to this location from now on."""
    quoted = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{quoted}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def cluster_rewrite(df: DataFrame, path: str, cluster_col: str, tie_col: str | None = None,
                    files: int | None = None, fmt: str = "parquet", rows_per_file: int = 2_000_000) -> None:
    """Rewrite rows to a new location so that each file covers a narrow range of one column.

    Range partitioning on the column (and a tie column, so a hot value can still
    spread over several files) followed by a sort within each file.  The file
    count follows the row count (``rows_per_file``), never fewer files than
    cores.  Rows are unchanged; the input location is never written.
    """
    keys = [cluster_col] + ([tie_col] if tie_col else [])
    cores = df.sparkSession.sparkContext.defaultParallelism
    n = files or max(1, cores, -(-df.count() // rows_per_file))
    (df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
     .sortWithinPartitions(*keys)
     .write.mode("errorifexists").format(fmt).save(path))


#: Each column's place is told to one part in 2^PLACE_BITS of the rows.
PLACE_BITS = 10


def cluster_by_several(df: DataFrame, path: str, columns: list[str], files: int, rows_per_file: int = 2_000_000) -> None:
    """Write rows to a new location so that a filter on any one of ``columns`` skips most files.

    Each value's place in its column, by rows before it, is a number of ``PLACE_BITS``
    bits.  Interleaving the columns' bits puts rows next to each other that
    are close in all columns; the files are ranges of that order.  A common
    combination of values may fill several files.
    """
    placed, total = df, df.count()
    for k, c in enumerate(columns):
        counts = df.groupBy(F.col(f"`{c}`").alias("value"), F.isnull(f"`{c}`").alias("missing")).agg(F.count(F.lit(1)).alias("n"))
        before = running_sums(counts, ["value"], ["n"]).select(
            "value", (F.floor((F.col("n_cum") - F.col("n")) * 2**PLACE_BITS / F.lit(max(total, 1)))).cast("bigint").alias(f"__place{k}"))
        before = lookup(before.withColumnRenamed("value", f"__value{k}"))
        placed = placed.join(before, F.col(f"`{c}`").eqNullSafe(F.col(f"__value{k}")), "left").drop(f"__value{k}")
    bits = [F.shiftleft(F.shiftright(F.col(f"__place{k}"), b).bitwiseAND(F.lit(1)), b * len(columns) + k)
            for b in range(PLACE_BITS) for k in range(len(columns))]
    order = reduce(lambda a, b: a + b, bits)
    spread_over = max(files, -(-total // rows_per_file))
    (placed.withColumn("__order", order).repartitionByRange(spread_over, "__order", F.xxhash64(*[f"`{c}`" for c in df.columns]))
     .select(*[f"`{c}`" for c in df.columns]).write.mode("errorifexists").parquet(path))


def files_per_value(table: DataFrame, columns: list[str]) -> DataFrame:
    """For each value of ``columns``: its ``rows``, the ``files`` whose smallest and largest value enclose it, and ``table_files``.

    For null, the files that hold one.
    """
    stats = [s for k, c in enumerate(columns) for s in (F.min(c).alias(f"low{k}"), F.max(c).alias(f"high{k}"), F.max(F.isnull(c)).alias(f"null{k}"))]
    ranges = materialize(table.groupBy(F.col("_metadata.file_path").alias("file")).agg(*stats))
    found = []
    for k, c in enumerate(columns):
        files = ranges.agg(F.collect_list(F.struct(F.col(f"low{k}").alias("low"), F.col(f"high{k}").alias("high"), F.col(f"null{k}").alias("null"))).alias("ranges"))
        needed = F.size(F.filter("ranges", lambda f: F.when(F.col("value").isNull(), f["null"]).otherwise((f["low"] <= F.col("value")) & (f["high"] >= F.col("value")))))
        # The files' ranges are a single row next to every value.
        found.append(table.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows")).join(F.broadcast(files), how="cross").select(
            F.lit(c).alias("column_name"), F.col("value").cast("string").alias("value"), "rows", needed.cast("bigint").alias("files"),
            F.size("ranges").cast("bigint").alias("table_files")))
    return reduce(DataFrame.unionByName, found)
