"""Jobs over stored run metrics: parse snapshots, compare batch configurations, the latest online tiles.

``run_reports`` holds one row per metrics file (path, text, modification
time); ``quarry.sources.metric_files.read_metric_folder`` produces the same
shape from a real folder of JSON files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import percent_text
from quarry.sources.metric_files import parse_metric_bodies
from quarry.sources.tables import read_table

SCAN_COLUMNS = ["file_path", "kind", "time", "memory_used", "jobs", "samples", "accuracy", "precision",
                "recall", "f1", "confusion_matrix"]
ONLINE_COLUMNS = ["file_path", "modified", "samples", "accuracy", "precision", "recall", "f1",
                  "confusion_matrix"]


def reports(spark: SparkSession, source: str) -> DataFrame:
    return parse_metric_bodies(read_table(spark, source, "run_reports"))


def run_metrics_scan(spark: SparkSession, source: str) -> DataFrame:
    """One row per readable metrics file, fields typed; unreadable files give no row."""
    return reports(spark, source).select(*SCAN_COLUMNS)


def by_configuration(parsed: DataFrame) -> DataFrame:
    """Mean time, memory and accuracy per batch configuration (file name without 'metrics_' and '.json')."""
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    config = F.regexp_replace(F.regexp_replace(name, r"^metrics_", ""), r"\.json$", "")
    batch = parsed.where(F.col("kind") == "batch").withColumn("configuration", config)
    return batch.groupBy("configuration").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("time").alias("mean_time"),
        F.avg("memory_used").alias("mean_memory_used"), F.avg("accuracy").alias("mean_accuracy"))


def run_metrics_by_config(spark: SparkSession, source: str) -> DataFrame:
    return by_configuration(reports(spark, source))


def latest_online(parsed: DataFrame) -> DataFrame:
    """The online snapshot with the latest modification time (ties to the greatest path), or no row."""
    online = parsed.where(F.col("kind") == "online")
    best = online.agg(F.max_by(F.struct(*ONLINE_COLUMNS), F.struct("modified", "file_path")).alias("s"))
    return best.where(F.col("s").isNotNull()).select("s.*")


def online_metrics_latest(spark: SparkSession, source: str) -> DataFrame:
    return latest_online(reports(spark, source))


def tiles(latest: DataFrame) -> DataFrame:
    """Display strings: sample count, and accuracy, precision, recall as percentages with two decimals."""
    return latest.select(F.col("samples").cast("string").alias("samples"),
                         percent_text("accuracy").alias("accuracy"),
                         percent_text("precision").alias("precision"),
                         percent_text("recall").alias("recall"))


def online_metrics_tiles(spark: SparkSession, source: str) -> DataFrame:
    return tiles(online_metrics_latest(spark, source))


RUN_METRICS_BY_CONFIG_SQL = """
WITH parsed AS (
  SELECT file_path, TRY_CAST(body AS JSON) AS j FROM run_reports),
objects AS (
  SELECT file_path, j FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
batch AS (
  SELECT regexp_replace(regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '^metrics_', ''),
                        '\\.json$', '') AS configuration,
         TRY_CAST(json_extract(j, '$.time') AS DOUBLE) AS time,
         TRY_CAST(json_extract(j, '$.memory_used') AS DOUBLE) AS memory_used,
         TRY_CAST(json_extract(j, '$.accuracy') AS DOUBLE) AS accuracy
  FROM objects WHERE json_extract(j, '$.samples') IS NULL)
SELECT configuration, count(*) AS runs, avg(time) AS mean_time, avg(memory_used) AS mean_memory_used,
       avg(accuracy) AS mean_accuracy
FROM batch GROUP BY configuration
"""
