"""Jobs over the crash report table: profile, dashboard figures and association with the label.

Each job takes ``(spark, source)``, where ``source`` is a folder holding
``crashes.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import parse_local_timestamp
from quarry.operators import association, profile
from quarry.session import lookup
from quarry.sources.tables import read_table

LABEL = "crash_type"
# Label values in their fixed code order: 0 = no injury, 1 = injury or tow.
LABEL_ORDER = ("NO INJURY / DRIVE AWAY", "INJURY AND / OR TOW DUE TO CRASH")

# Categorical columns tested for association with the label.
CANDIDATE_COLUMNS = [
    "traffic_control_device", "weather_condition", "lighting_condition", "first_crash_type",
    "trafficway_type", "alignment", "roadway_surface_cond", "road_defect", "intersection_related_i",
    "damage", "prim_contributory_cause", "most_severe_injury",
]
# Text columns summarised by the profile.
TEXT_COLUMNS = [
    "traffic_control_device", "weather_condition", "lighting_condition", "first_crash_type",
    "trafficway_type", "alignment", "roadway_surface_cond", "road_defect", "crash_type",
    "intersection_related_i", "damage", "prim_contributory_cause", "most_severe_injury",
]
NUMERIC_COLUMNS = [
    "num_units", "injuries_total", "injuries_fatal", "injuries_incapacitating",
    "injuries_non_incapacitating", "injuries_reported_not_evident", "injuries_no_indication",
    "crash_hour", "crash_day_of_week", "crash_month",
]
# Counts correlated by rank with the coded label.
SPEARMAN_COLUMNS = [
    "injuries_total", "injuries_fatal", "num_units", "injuries_incapacitating",
    "injuries_non_incapacitating", "injuries_reported_not_evident", "injuries_no_indication",
]
# Ordinal columns correlated by Kendall's tau-b with the coded label.
KENDALL_COLUMNS = ["crash_hour", "crash_day_of_week", "crash_month"]
HISTOGRAM_COLUMNS = ["crash_hour", "crash_day_of_week", "crash_month"]


def crashes(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "crashes")


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Position, type and non-missing count of every crash column."""
    return profile.column_profile(crashes(spark, source))


def numeric_summary(spark: SparkSession, source: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the numeric crash columns."""
    return profile.numeric_summary(crashes(spark, source), NUMERIC_COLUMNS)


def categorical_summary(spark: SparkSession, source: str) -> DataFrame:
    """Non-null count, distinct count, mode and its frequency of the text columns."""
    return profile.categorical_summary(crashes(spark, source), TEXT_COLUMNS)


def value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Frequency and rank of every value of every text column."""
    return profile.value_counts(crashes(spark, source), TEXT_COLUMNS)


def histograms(spark: SparkSession, source: str) -> DataFrame:
    """Ten equal-width bins of hour, weekday and month."""
    return profile.histogram(crashes(spark, source), HISTOGRAM_COLUMNS, bins=10)


def with_crash_time(df: DataFrame) -> DataFrame:
    ts = parse_local_timestamp("crash_date")
    return df.withColumn("crash_ts", ts).withColumn("crash_day", F.to_date("crash_ts"))


def date_parse(spark: SparkSession, source: str) -> DataFrame:
    """Crash date text read as a wall-clock timestamp and a calendar day."""
    return with_crash_time(crashes(spark, source)).select("crash_id", "crash_date", "crash_ts", "crash_day")


def overview(spark: SparkSession, source: str) -> DataFrame:
    """Record count, distinct crash types and the span of readable crash days."""
    df = with_crash_time(crashes(spark, source))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(LABEL).alias("crash_types"),
                  F.min("crash_day").alias("first_day"), F.max("crash_day").alias("last_day"))


def weekday_counts(spark: SparkSession, source: str) -> DataFrame:
    """Crashes per day of the week (1 = Sunday), in day order."""
    return profile.count_by(crashes(spark, source), "crash_day_of_week")


def type_share(spark: SparkSession, source: str) -> DataFrame:
    """Count and percentage of each crash type among labelled records."""
    return profile.category_share(crashes(spark, source), LABEL)


def hour_weekday_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Crash counts by hour (rows) and weekday d1..d7 (columns); empty cells are null."""
    return profile.count_pivot(crashes(spark, source), "crash_hour", "crash_day_of_week",
                               list(range(1, 8)), [f"d{d}" for d in range(1, 8)])


def label_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Zero-filled contingency table of weather condition against crash type."""
    return profile.crosstab(crashes(spark, source), "weather_condition", LABEL)


def _chi(spark: SparkSession, source: str) -> DataFrame:
    cells = association.contingency_cells(crashes(spark, source), CANDIDATE_COLUMNS, LABEL)
    return association.chi_square(cells, CANDIDATE_COLUMNS)


def chi_square(spark: SparkSession, source: str) -> DataFrame:
    """Chi-square of each candidate column against the crash type (Yates for 2x2)."""
    return _chi(spark, source).select("column_name", "levels", "n", "chi2", "dof")


def cramers_v(spark: SparkSession, source: str) -> DataFrame:
    """Cramer's V of each candidate column against the crash type."""
    return association.cramers_v(_chi(spark, source)).select("column_name", "cramers_v")


def label_factorize(spark: SparkSession, source: str) -> DataFrame:
    """Crash type coded by first appearance in crash_id order; null is -1."""
    return association.factorize(crashes(spark, source), LABEL, "crash_id")


def with_label_code(df: DataFrame) -> DataFrame:
    """Add ``label``: the first-appearance code of the crash type (null counts as -1)."""
    codes = lookup(association.factorize(df, LABEL, "crash_id", code="label"))
    return df.join(codes, df[LABEL].eqNullSafe(codes[LABEL]), "left").drop(codes[LABEL])


def spearman_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Spearman correlation of the injury counts, unit count and coded crash type."""
    df = with_label_code(crashes(spark, source))
    return association.spearman(df, SPEARMAN_COLUMNS + ["label"]).select("x", "y", "rho")


def kendall_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Kendall tau-b of hour, weekday, month and coded crash type."""
    df = with_label_code(crashes(spark, source))
    return association.kendall_tau_b(df, KENDALL_COLUMNS + ["label"])


WEEKDAY_COUNTS_SQL = """
SELECT crash_day_of_week, count(*) AS count
FROM crashes WHERE crash_day_of_week IS NOT NULL
GROUP BY crash_day_of_week ORDER BY crash_day_of_week
"""

TYPE_SHARE_SQL = """
SELECT crash_type, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM crashes WHERE crash_type IS NOT NULL GROUP BY crash_type
"""

HOUR_WEEKDAY_PIVOT_SQL = """
SELECT crash_hour,
       nullif(count(*) FILTER (WHERE crash_day_of_week = 1), 0) AS d1,
       nullif(count(*) FILTER (WHERE crash_day_of_week = 2), 0) AS d2,
       nullif(count(*) FILTER (WHERE crash_day_of_week = 3), 0) AS d3,
       nullif(count(*) FILTER (WHERE crash_day_of_week = 4), 0) AS d4,
       nullif(count(*) FILTER (WHERE crash_day_of_week = 5), 0) AS d5,
       nullif(count(*) FILTER (WHERE crash_day_of_week = 6), 0) AS d6,
       nullif(count(*) FILTER (WHERE crash_day_of_week = 7), 0) AS d7
FROM crashes WHERE crash_hour IS NOT NULL AND crash_day_of_week IS NOT NULL
GROUP BY crash_hour
"""

LABEL_CROSSTAB_SQL = """
WITH used AS (SELECT weather_condition, crash_type FROM crashes
              WHERE weather_condition IS NOT NULL AND crash_type IS NOT NULL),
     xs AS (SELECT DISTINCT weather_condition FROM used),
     ys AS (SELECT DISTINCT crash_type FROM used),
     cells AS (SELECT weather_condition, crash_type, count(*) AS n FROM used GROUP BY ALL)
SELECT xs.weather_condition, ys.crash_type, coalesce(cells.n, 0) AS n
FROM xs CROSS JOIN ys
LEFT JOIN cells USING (weather_condition, crash_type)
"""

DATE_PARSE_SQL = """
SELECT crash_id, crash_date,
       coalesce(try_strptime(trim(crash_date), '%m/%d/%Y %I:%M:%S %p'),
                try_strptime(trim(crash_date), '%Y-%m-%d %H:%M:%S'),
                try_strptime(trim(crash_date), '%Y-%m-%dT%H:%M:%S.%g')) AS crash_ts,
       CAST(crash_ts AS DATE) AS crash_day
FROM crashes
"""

LABEL_FACTORIZE_SQL = """
WITH firsts AS (SELECT crash_type, min(crash_id) AS first FROM crashes GROUP BY crash_type)
SELECT crash_type, CAST(row_number() OVER (ORDER BY first, crash_type) - 1 AS INTEGER) AS code
FROM firsts WHERE crash_type IS NOT NULL
UNION ALL
SELECT crash_type, -1 FROM firsts WHERE crash_type IS NULL
"""

VALUE_COUNTS_SQL = """
WITH long AS (
  UNPIVOT (SELECT traffic_control_device, weather_condition, lighting_condition, first_crash_type,
                  trafficway_type, alignment, roadway_surface_cond, road_defect, crash_type,
                  intersection_related_i, damage, prim_contributory_cause, most_severe_injury
           FROM crashes)
  ON COLUMNS(*) INTO NAME column_name VALUE value),
counted AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY ALL)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank
FROM counted
"""

OVERVIEW_SQL = """
WITH parsed AS (
  SELECT crash_type,
         CAST(coalesce(try_strptime(trim(crash_date), '%m/%d/%Y %I:%M:%S %p'),
                       try_strptime(trim(crash_date), '%Y-%m-%d %H:%M:%S'),
                       try_strptime(trim(crash_date), '%Y-%m-%dT%H:%M:%S.%g')) AS DATE) AS d
  FROM crashes)
SELECT count(*) AS rows, count(DISTINCT crash_type) AS crash_types, min(d) AS first_day, max(d) AS last_day
FROM parsed
"""
