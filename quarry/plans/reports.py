"""Page-level reports assembled from the crash jobs, as one long table each.

A report is a union of small result tables in a common shape,
``(section, column_name, item, value, text)``, so a page renders each section
by filtering on it.  Every section is computed by the same operators as the
individual jobs; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import association, profile
from quarry.plans import crashes as C

def _rows(df: DataFrame, section: str, column_name, item, value=None, text=None) -> DataFrame:
    def as_col(c, kind):
        if c is None:
            return F.lit(None).cast(kind)
        return (F.col(c) if isinstance(c, str) else c).cast(kind)

    return df.select(F.lit(section).alias("section"), as_col(column_name, "string").alias("column_name"),
                     as_col(item, "string").alias("item"), as_col(value, "double").alias("value"),
                     as_col(text, "string").alias("text"))


def dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Overview page: record count, label count, date span, weekday counts, label shares, hour x weekday grid."""
    df = C.with_crash_time(C.crashes(spark, source))
    overview = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(C.LABEL).alias("crash_types"),
                      F.min("crash_day").alias("first_day"), F.max("crash_day").alias("last_day"))

    def entry(item, value, text):
        return F.struct(F.lit(item).alias("item"), value.cast("double").alias("value"), text.cast("string").alias("text"))

    span = F.concat_ws(" - ", F.col("first_day").cast("string"), F.col("last_day").cast("string"))
    head = overview.select(F.inline(F.array(
        entry("rows", F.col("rows"), F.lit(None)), entry("crash_types", F.col("crash_types"), F.lit(None)),
        entry("date_span", F.lit(None), span))))
    weekday = profile.count_by(df, "crash_day_of_week")
    share = profile.category_share(df, C.LABEL)
    grid = (df.where(F.col("crash_hour").isNotNull() & F.col("crash_day_of_week").isNotNull())
            .groupBy("crash_hour", "crash_day_of_week").agg(F.count(F.lit(1)).alias("n")))
    return (_rows(head, "overview", None, "item", "value", "text")
            .unionByName(_rows(weekday, "weekday_counts", None, "crash_day_of_week", "count"))
            .unionByName(_rows(share, "label_share", None, C.LABEL, "percent", F.col("count").cast("string")))
            .unionByName(_rows(grid, "hour_weekday", F.col("crash_hour").cast("string"),
                               "crash_day_of_week", "n")))


def eda_report(spark: SparkSession, source: str) -> DataFrame:
    """Exploratory report: profile, summaries, value counts, histograms, association with the label."""
    df = C.crashes(spark, source)
    prof = profile.column_profile(df)
    numeric = profile.numeric_summary(df, C.NUMERIC_COLUMNS)
    stats = numeric.select("column_name", F.inline(F.array(*[
        F.struct(F.lit(s).alias("item"), F.col(s).cast("double").alias("value"))
        for s in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")])))
    cats = profile.categorical_summary(df, C.TEXT_COLUMNS)
    counts = profile.value_counts(df, C.TEXT_COLUMNS)
    hist = profile.histogram(df, C.HISTOGRAM_COLUMNS, 10)
    chi = association.cramers_v(association.chi_square(
        association.contingency_cells(df, C.CANDIDATE_COLUMNS, C.LABEL), C.CANDIDATE_COLUMNS))
    return (_rows(prof, "column_profile", "column_name", "data_type", "non_null", F.col("position").cast("string"))
            .unionByName(_rows(stats, "numeric_summary", "column_name", "item", "value"))
            .unionByName(_rows(cats, "categorical_summary", "column_name", "top", "freq",
                               F.concat_ws("/", F.col("count").cast("string"), F.col("unique").cast("string"))))
            .unionByName(_rows(counts, "value_counts", "column_name", "value", "count", F.col("rank").cast("string")))
            .unionByName(_rows(hist, "histogram", "column_name", F.col("bin").cast("string"), "count",
                               F.format_string("[%.4f, %.4f]", "lower", "upper")))
            .unionByName(_rows(chi, "cramers_v", "column_name", F.lit("cramers_v"), "cramers_v",
                               F.format_string("chi2=%.6f dof=%d", "chi2", "dof"))))
