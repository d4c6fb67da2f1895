"""Jobs that write data out and read it back: row keys, CSV slices, message publishing,
CSV ingestion and year-partitioned tables.

Writes go to a fresh folder under the session's work folder; each job returns
what a reader of the written files sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.prepare import copies_row_key
from quarry.plans.feeds import ACCIDENT_NUMBERS, ACCIDENT_TEXT, ACCIDENT_TOPIC, ROAD_FIELDS, ROAD_TOPIC
from quarry.session import run_folder
from quarry.sources.tables import (load_table, read_csv, read_table, save_table, widen_integral_types,
                                   write_csv)
from quarry.sources.topics import as_messages, publish, read_log

ACCIDENT_SLICE = ["crash_date", "first_crash_type", "num_units", "crash_hour", "crash_day_of_week",
                  "crash_month", "crash_type"]
ROAD_SLICE = ROAD_FIELDS
ACCIDENT_PAYLOAD = ACCIDENT_TEXT + ACCIDENT_NUMBERS + ["crash_type"]
SENT_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def crash_row_key(spark: SparkSession, source: str) -> DataFrame:
    """Dense 0-based row key of every crash row in crash_id order; copies take consecutive keys."""
    crashes = read_table(spark, source, "crashes").select("crash_id")
    return copies_row_key(crashes, "crash_id").select("crash_id", "row_key")


def _slice_schema(crashes: DataFrame, columns: list[str]) -> T.StructType:
    fields = [T.StructField("row_key", T.LongType())]
    fields += [T.StructField(c, crashes.schema[c].dataType) for c in columns]
    return T.StructType(fields)


def export_slices(crashes: DataFrame, folder: str) -> tuple[str, str]:
    """Write the accident and road slices as CSV with a header, row key first."""
    keyed = copies_row_key(crashes.select("crash_id", *ACCIDENT_SLICE, *ROAD_SLICE), "crash_id")
    accident, road = f"{folder}/accidents_info", f"{folder}/road_conditions"
    write_csv(keyed.select("row_key", *ACCIDENT_SLICE), accident)
    write_csv(keyed.select("row_key", *ROAD_SLICE), road)
    return accident, road


def crash_slices_export(spark: SparkSession, source: str) -> DataFrame:
    """Export both slices, read them back and join them on the row key."""
    crashes = read_table(spark, source, "crashes")
    accident, road = export_slices(crashes, run_folder(spark, "crash_slices"))
    a = read_csv(spark, accident, schema=_slice_schema(crashes, ACCIDENT_SLICE))
    r = read_csv(spark, road, schema=_slice_schema(crashes, ROAD_SLICE))
    return a.join(r, "row_key").select("row_key", *ACCIDENT_SLICE, *ROAD_SLICE)


def crash_messages(crashes: DataFrame, partitions: int = 3) -> DataFrame:
    """Two keyed JSON messages per crash row, one per slice topic; nulls are written, not dropped."""
    sent_at = F.date_format(F.current_timestamp(), SENT_AT_FORMAT)
    opts = {"ignoreNullFields": "false"}

    def envelope(fields):
        return F.to_json(F.struct(sent_at.alias("timestamp"),
                                  F.struct(*[F.col(c) for c in fields]).alias("accident_data")), opts)

    key = F.col("crash_id").cast("string")
    accident = as_messages(crashes, ACCIDENT_TOPIC, key, envelope(ACCIDENT_PAYLOAD), partitions)
    road = as_messages(crashes, ROAD_TOPIC, key, envelope(ROAD_FIELDS), partitions)
    return accident.unionByName(road)


def published_view(log: DataFrame) -> DataFrame:
    """Published messages as topic, key text, payload JSON text and sending time."""
    text = F.col("value").cast("string")
    return log.select("topic", F.col("key").cast("string").alias("key"),
                      F.get_json_object(text, "$.accident_data").alias("payload"),
                      F.get_json_object(text, "$.timestamp").alias("sent_at"))


def crash_feed_publish(spark: SparkSession, source: str) -> DataFrame:
    """Publish every crash row to both slice topics of a file log, then read the log back."""
    crashes = read_table(spark, source, "crashes")
    log = run_folder(spark, "crash_log")
    publish(crash_messages(crashes), log)
    return published_view(read_log(spark, log, [ACCIDENT_TOPIC, ROAD_TOPIC]))


def crimes_csv_roundtrip(spark: SparkSession, source: str) -> DataFrame:
    """Write crimes as CSV with a header, read it back with inferred types (ints widened to the source)."""
    crimes = read_table(spark, source, "crimes")
    path = run_folder(spark, "crimes_csv")
    write_csv(crimes, path)
    back = widen_integral_types(read_csv(spark, path), crimes.schema)
    return back.select(*crimes.columns)


def crimes_partitioned_write(spark: SparkSession, source: str) -> DataFrame:
    """Write crimes partitioned by occurrence year (nulls in their own folder) and read it back."""
    crimes = read_table(spark, source, "crimes")
    path = run_folder(spark, "crimes_by_year")
    save_table(crimes, path, partition_by=["OCC_YEAR"])
    return load_table(spark, path, schema=crimes.schema).select(*crimes.columns)


def crimes_of_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """One year of a year-partitioned crime table; the filter prunes folders before any file is opened."""
    return spark.read.parquet(path).where(F.col("OCC_YEAR") == year)
