"""Jobs over the crime table: cleaning, encodings, the multiclass classifier and baselines.

Each job takes ``(spark, source)``, where ``source`` holds ``crimes.parquet``.
The classifier job stores its fitted pipeline and a JSON run record under the
session's work folder; the scoring job reloads the stored pipeline.
"""

from __future__ import annotations

import resource
import time
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import text_to_int, wall_clock_micros
from quarry.operators import association, evaluation, features, profile, summaries
from quarry.operators.ordering import running_sums
from quarry.operators.prepare import seeded_split
from quarry.session import computed_once, materialize, run_folder, stable_folder
from quarry.sources.metric_files import parse_metric_bodies, read_metric_folder, write_json_file, write_json_record
from quarry.sources.models import load_model
from quarry.sources.tables import cluster_by_several, files_per_value, read_table

LABEL = "MCI_CATEGORY"
ONE_HOT_COLUMNS = ["DIVISION", "PREMISES_TYPE", "HOOD_158"]
INDEXED_COLUMNS = ["DIVISION", "PREMISES_TYPE", "HOOD_158", "OCC_DOW", "OCC_MONTH"]
NUMERIC_COLUMNS = ["OCC_DAY", "OCC_HOUR"]
ASSOCIATION_COLUMNS = ["DIVISION", "PREMISES_TYPE", "HOOD_158", "LOCATION_TYPE", "OCC_DOW"]
CLEAN_COLUMNS = ["OBJECTID", "OCC_MONTH", "OCC_DAY", "OCC_DOW", "OCC_HOUR", "DIVISION",
                 "PREMISES_TYPE", "HOOD_158", "MCI_CATEGORY"]
# Weekday names as exported, Sunday first; output columns use them in lower case.
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def crimes(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "crimes")


def sentinel_cast(spark: SparkSession, source: str) -> DataFrame:
    """Day and hour text ('12', '12.0', ' 7', 'None', '') read as truncated integers."""
    return crimes(spark, source).select("OBJECTID", text_to_int("OCC_DAY").alias("OCC_DAY"),
                                        text_to_int("OCC_HOUR").alias("OCC_HOUR"))


def clean_rows(df: DataFrame, *also: str) -> DataFrame:
    """Keep the classifier's columns and ``also``, cast day and hour, drop rows missing either."""
    cast = df.withColumn("OCC_DAY", text_to_int("OCC_DAY")).withColumn("OCC_HOUR", text_to_int("OCC_HOUR"))
    return computed_once(cast.select(*CLEAN_COLUMNS, *also)).na.drop(subset=["OCC_DAY", "OCC_HOUR"])


def clean(spark: SparkSession, source: str) -> DataFrame:
    return clean_rows(crimes(spark, source))


def train_test_split(spark: SparkSession, source: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Each cleaned row tagged 'train' or 'test' (test with probability 0.2), stable for a seed."""
    return seeded_split(clean(spark, source), "OBJECTID", TEST_FRACTION, seed).select("OBJECTID", "split")


def frequency_index(spark: SparkSession, source: str) -> DataFrame:
    """Frequency index of the categorical columns over cleaned rows."""
    return features.frequency_index(clean(spark, source), INDEXED_COLUMNS).select(
        "column_name", "value", "count", "idx")


def label_index(spark: SparkSession, source: str) -> DataFrame:
    """Label codes 0.0, 1.0, ... by descending frequency of the major-crime category."""
    idx = features.frequency_index(clean(spark, source), [LABEL])
    return idx.select(F.col("value").alias(LABEL), "count", F.col("idx").cast("double").alias("label"))


def _encoded(spark: SparkSession, source: str, scale: str | None) -> DataFrame:
    rows = clean(spark, source)
    stages = features.feature_stages(ONE_HOT_COLUMNS, NUMERIC_COLUMNS, scale=scale)
    return features.fit_features(rows, stages).transform(rows)


def one_hot(spark: SparkSession, source: str) -> DataFrame:
    """Division, premises and neighbourhood one-hot vectors (dense arrays) per cleaned row."""
    rows = clean(spark, source)
    model = Pipeline(stages=features.one_hot_stages(ONE_HOT_COLUMNS)).fit(rows)
    out = model.transform(rows)
    return out.select("OBJECTID", features.as_array("DIVISION_vec").alias("division_vec"),
                      features.as_array("PREMISES_TYPE_vec").alias("premises_vec"),
                      features.as_array("HOOD_158_vec").alias("hood_vec"))


def assemble(spark: SparkSession, source: str) -> DataFrame:
    """One-hot vectors, then day and hour, concatenated into one feature array."""
    return _encoded(spark, source, None).select("OBJECTID", features.as_array("features").alias("features"))


def scale_unit_variance(spark: SparkSession, source: str) -> DataFrame:
    """Assembled features divided slot-wise by their sample standard deviation, no centring."""
    return _encoded(spark, source, "unit_variance").select(
        "OBJECTID", features.as_array("features").alias("scaled"))


def classifier_pipeline() -> Pipeline:
    """Index, one-hot, assemble, scale to unit variance, index the label, multinomial logistic."""
    stages = features.feature_stages(ONE_HOT_COLUMNS, NUMERIC_COLUMNS, scale="unit_variance")
    stages.append(StringIndexer(inputCol=LABEL, outputCol="label", handleInvalid="error",
                                stringOrderType="frequencyDesc"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=10,
                                     regParam=0.01, family="multinomial"))
    return Pipeline(stages=stages)


def model_path(spark: SparkSession, source: str) -> str:
    return stable_folder(spark, "crime_classifier", source)


def _train_and_test(spark: SparkSession, read) -> tuple[PipelineModel, dict, dict]:
    """Fit and test the classifier on the table that ``read`` returns: the model, row counts and the run's record."""
    sc = spark.sparkContext
    group = f"crime-classify-{uuid.uuid4().hex[:8]}"
    sc.setJobGroup(group, "crime classifier")
    started = time.time()
    raw = read()
    # Cleaned and split once; fitting, scoring and counting all read the result.
    rows = seeded_split(clean_rows(raw), "OBJECTID", TEST_FRACTION, SPLIT_SEED).persist()
    try:
        model = classifier_pipeline().fit(rows.where(F.col("split") == "train"))
        model.stages[-2].setHandleInvalid("keep")  # a category that only test rows have can only be missed
        scored = model.transform(rows.where(F.col("split") == "test"))
        sizes = Counter({r["split"]: r["count"] for r in rows.groupBy("split").count().collect()})
        counts = {"rows_read": raw.count(), "rows_clean": sizes.total(), "rows_train": sizes["train"], "rows_test": sizes["test"]}
        accuracy = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    finally:
        rows.unpersist()
        sc.setLocalProperty("spark.jobGroup.id", None)
    return model, counts, {
        "time": max(round(time.time() - started, 2), 0.01), "memory_used": resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024.0,
        "jobs": sorted(int(j) for j in sc.statusTracker().getJobIdsForGroup(group)), "accuracy": float(accuracy) if accuracy is not None else None}


def classify(spark: SparkSession, source: str) -> DataFrame:
    """Clean, split 80/20, fit the classifier on train, report test accuracy; store model and run record."""
    model, counts, record = _train_and_test(spark, lambda: crimes(spark, source))
    model.write().overwrite().save(model_path(spark, source))
    write_json_record(spark, run_folder(spark, "crime_classify") + "/metrics", record)
    return spark.createDataFrame(
        [(*(int(counts[c]) for c in ("rows_read", "rows_clean", "rows_train", "rows_test")), record["accuracy"])],
        "rows_read bigint, rows_clean bigint, rows_train bigint, rows_test bigint, accuracy double")


#: Partitions of the cached input in the configuration ``opt``.
CACHED_PARTITIONS = 16


def classify_runs(spark: SparkSession, source: str, runs: int = 2) -> DataFrame:
    """Time the classifier with its input read anew each time (``raw``) and cached in ``CACHED_PARTITIONS`` partitions (``opt``).

    Every run writes ``run<k>/metrics_<configuration>.json``; the returned rows are read from those files.
    """
    folder = run_folder(spark, "crime_classify_runs")
    for run in range(1, runs + 1):
        for configuration in ("raw", "opt"):
            cached = []

            def read() -> DataFrame:
                if configuration == "raw":
                    return crimes(spark, source)
                cached.append(crimes(spark, source).repartition(CACHED_PARTITIONS).persist())
                return cached[0]

            try:
                record = _train_and_test(spark, read)[2]
            finally:
                for table in cached:
                    table.unpersist()
            write_json_file(spark, f"{folder}/run{run}/metrics_{configuration}.json", record)
    found = parse_metric_bodies(read_metric_folder(spark, folder))
    part = lambda pattern: F.regexp_extract("file_path", pattern, 1)
    return found.select(part(r"/metrics_([^/]*)[.]json$").alias("configuration"), part(r"/run([0-9]+)/[^/]*$").cast("int").alias("run"),
                        "time", "memory_used", "jobs", "accuracy")


def load_classifier(spark: SparkSession, source: str) -> PipelineModel:
    """The classifier that ``classify`` stored for this input; an error if there is none."""
    return load_model(PipelineModel, model_path(spark, source), "crime.classify")


def batch_score(spark: SparkSession, source: str) -> DataFrame:
    """Score every cleaned row with the stored classifier: predicted category and its probability."""
    model = load_classifier(spark, source)
    labels = model.stages[-2].labels
    scored = model.transform(clean(spark, source))
    names = F.array(*[F.lit(v) for v in labels])
    return scored.select("OBJECTID", F.element_at(names, F.col("prediction").cast("int") + 1).alias("prediction"),
                         F.array_max(features.as_array("probability")).alias("probability"))


def classify_by_division(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy and weighted F1 of the stored classifier on the test rows of each police division."""
    model = load_classifier(spark, source)
    names = F.array(*[F.lit(v) for v in model.stages[-2].labels])
    test = seeded_split(clean(spark, source), "OBJECTID", TEST_FRACTION, SPLIT_SEED).where(F.col("split") == "test")
    guessed = model.transform(test).select("DIVISION", LABEL, F.element_at(names, F.col("prediction").cast("int") + 1).alias("guess"))
    return _scores_per(guessed, "DIVISION")


def _scores_per(guessed: DataFrame, group: str) -> DataFrame:
    """Rows, accuracy and weighted F1 of the category ``guess`` in each value of ``group``."""
    cells = guessed.groupBy(group, F.col(LABEL).alias("truth"), "guess").agg(F.count(F.lit(1)).alias("n"))
    hit = F.when(F.col("truth") == F.col("guess"), F.col("n")).otherwise(0)
    # Each cell counts for its true category and for the predicted one.
    sides = cells.select(group, F.inline(F.array(
        F.struct(F.col("truth").alias("category"), F.col("n").alias("support"), F.col("n").alias("total"), hit.alias("hits")),
        F.struct(F.col("guess").alias("category"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("total"), F.lit(0).cast("bigint").alias("hits")))))
    categories = sides.groupBy(group, "category").agg(*[F.sum(c).alias(c) for c in ("support", "total", "hits")])
    return categories.groupBy(group).agg(
        F.sum("support").alias("rows"), (F.sum("hits") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("support") * 2 * F.col("hits") / F.col("total")) / F.sum("support")).alias("weighted_f1"))


def classify_next_year(spark: SparkSession, source: str, parallelism: int = 4) -> DataFrame:
    """For each year of report, scores of the classifier learned from all earlier years, next to always guessing their commonest category.

    A category that no earlier year has can only be missed; if the earlier years have a single one, it is the guess.
    """
    dated = crimes(spark, source).withColumn("report_year", F.year("REPORT_DATE"))
    rows = clean_rows(dated, "report_year").persist()
    try:
        # One row per year and category.
        counts = rows.groupBy("report_year", LABEL).agg(F.count(F.lit(1)).alias("n")).collect()
        years = sorted({r["report_year"] for r in counts})

        def test_year(year: int) -> tuple:
            earlier, own = Counter(), Counter()
            for r in counts:
                if r["report_year"] <= year:
                    (own if r["report_year"] == year else earlier)[r[LABEL]] += r["n"]
            majority = min(earlier, key=lambda category: (-earlier[category], category))
            test = rows.where(F.col("report_year") == year)
            if len(earlier) == 1:
                guessed = test.withColumn("guess", F.lit(majority))
            else:
                model = classifier_pipeline().fit(rows.where(F.col("report_year") < year))
                model.stages[-2].setHandleInvalid("keep")
                names = F.array(*[F.lit(v) for v in model.stages[-2].labels])
                guessed = model.transform(test).withColumn("guess", F.element_at(names, F.col("prediction").cast("int") + 1))
            scores = _scores_per(guessed, "report_year").first()
            return (year, earlier.total(), own.total(), scores["accuracy"], scores["weighted_f1"], own[majority] / own.total())

        with ThreadPoolExecutor(parallelism) as pool:
            tested = list(pool.map(inheritable_thread_target(spark)(test_year), years[1:]))
    finally:
        rows.unpersist()
    return spark.createDataFrame(tested, "report_year int, rows_train bigint, rows_test bigint, accuracy double, weighted_f1 double, majority_accuracy double")


def majority_baseline(df: DataFrame) -> DataFrame:
    """Label, predicted category and number of rows: each premises type is given its most frequent category.

    Worked out from the counts per premises type and category; no row is joined.
    """
    rows = df.where(F.col("PREMISES_TYPE").isNotNull() & F.col(LABEL).isNotNull())
    counts = rows.groupBy("PREMISES_TYPE", LABEL).agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy("PREMISES_TYPE").agg(
        F.min_by(LABEL, F.struct((-F.col("n")).alias("k"), F.col(LABEL).alias("v"))).alias("predicted"),
        F.collect_list(F.struct(F.col(LABEL).alias("label"), "n")).alias("cells"))
        .select("predicted", F.inline("cells")))


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Zero-filled confusion matrix of the majority-per-premises baseline."""
    pred = majority_baseline(crimes(spark, source))
    return evaluation.confusion_counts(pred, "label", "predicted", "n").select(
        F.col("true_class").alias("true_category"), F.col("predicted_class").alias("predicted_category"), "n")


def rule_evaluation(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy, weighted F1 and macro metrics of the majority-per-premises baseline."""
    pred = majority_baseline(crimes(spark, source))
    return evaluation.summary_metrics(evaluation.confusion_counts(pred, "label", "predicted", "n"))


def cramers_v(spark: SparkSession, source: str) -> DataFrame:
    """Chi-square and Cramer's V of division, premises, neighbourhood, location and weekday."""
    cells = association.contingency_cells(crimes(spark, source), ASSOCIATION_COLUMNS, LABEL)
    return association.cramers_v(association.chi_square(cells, ASSOCIATION_COLUMNS)).select(
        "column_name", "levels", "n", "chi2", "cramers_v")


def hood_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Offences per neighbourhood and category, zero cells included."""
    return profile.crosstab(crimes(spark, source), "HOOD_158", LABEL)


def hour_weekday_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Offence counts by hour and weekday name; empty cells are null."""
    df = crimes(spark, source).select(text_to_int("OCC_HOUR").alias("hour"), F.trim("OCC_DOW").alias("dow"))
    df = df.where(F.col("dow").isin(*WEEKDAYS))
    return profile.count_pivot(df, "hour", "dow", WEEKDAYS, [d.lower() for d in WEEKDAYS])


def event_distinct_approx(spark: SparkSession, source: str) -> DataFrame:
    """Rows and estimated distinct incidents per division (HyperLogLog++, 2% relative error)."""
    df = crimes(spark, source).where(F.col("DIVISION").isNotNull())
    return df.groupBy("DIVISION").agg(F.count(F.lit(1)).alias("rows"),
                                      F.approx_count_distinct("EVENT_UNIQUE_ID", 0.02).alias("events"))


def report_delay_trend(spark: SparkSession, source: str) -> DataFrame:
    """How long crimes of each category take to be reported, and whether that delay rises or falls with the report date."""
    dated = crimes(spark, source).where("OCC_DATE IS NOT NULL")
    x, y = wall_clock_micros("REPORT_DATE"), wall_clock_micros("REPORT_DATE") - wall_clock_micros("OCC_DATE")
    cells = materialize(dated.groupBy(LABEL, x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("n")))
    per_delay = materialize(cells.groupBy(LABEL, "y").agg(F.sum("n").alias("n")))
    delays = running_sums(per_delay, ["y"], ["n"], group_cols=[LABEL])
    total = cells.groupBy(LABEL).agg(F.sum("n").alias("crimes"))
    reached = 2 * F.col("n_cum")  # the middle delay, or the two in the middle
    # One row per category, as in the result; otherwise a frequent category's delays could meet in one task.
    middle = delays.join(F.broadcast(total), LABEL).groupBy(LABEL, "crimes").agg(
        ((F.min(F.when(reached >= F.col("crimes"), F.col("y"))) + F.min(F.when(reached > F.col("crimes"), F.col("y")))) / 2 / 3_600_000_000).alias("median_hours"))
    return (middle.join(association.kendall_of_cells(cells, [LABEL], per_y=per_delay), LABEL)
            .select(LABEL, "crimes", "median_hours", F.col("tau").alias("trend")))


PLACE_AND_YEAR = ["HOOD_158", "OCC_YEAR"]
#: Files of the table laid out by place and year; larger tables have more.
PLACE_YEAR_FILES = 64


def place_year_files(spark: SparkSession, source: str) -> DataFrame:
    """Lay the table out for readers of one neighbourhood and of one year; how many files each value's reader opens."""
    path = run_folder(spark, "crimes_by_place_and_year")
    cluster_by_several(crimes(spark, source), path, PLACE_AND_YEAR, PLACE_YEAR_FILES)
    return files_per_value(spark.read.parquet(path), PLACE_AND_YEAR)


def profile_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Profile of every column per year of report, from summaries stored month by month."""
    folder = run_folder(spark, "crime_profile")
    summaries.store(crimes(spark, source).withColumn("report_month", F.trunc("REPORT_DATE", "month")), folder, "report_month")
    return summaries.combine(spark.read.parquet(folder).withColumn("report_year", F.year("report_month")), ["report_year"])


SENTINEL_CAST_SQL = """
SELECT OBJECTID,
       CASE WHEN regexp_full_match(trim(OCC_DAY), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(OCC_DAY) AS DECIMAL(38, 10))) AS INTEGER) END AS OCC_DAY,
       CASE WHEN regexp_full_match(trim(OCC_HOUR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(OCC_HOUR) AS DECIMAL(38, 10))) AS INTEGER) END AS OCC_HOUR
FROM crimes
"""

CLEAN_SQL = """
WITH c AS (
  SELECT OBJECTID, OCC_MONTH,
         CASE WHEN regexp_full_match(trim(OCC_DAY), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(OCC_DAY) AS DECIMAL(38, 10))) AS INTEGER) END AS OCC_DAY,
         OCC_DOW,
         CASE WHEN regexp_full_match(trim(OCC_HOUR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(OCC_HOUR) AS DECIMAL(38, 10))) AS INTEGER) END AS OCC_HOUR,
         DIVISION, PREMISES_TYPE, HOOD_158, MCI_CATEGORY
  FROM crimes)
SELECT * FROM c WHERE OCC_DAY IS NOT NULL AND OCC_HOUR IS NOT NULL
"""

TRAIN_TEST_SPLIT_SQL = """
WITH c AS (""" + CLEAN_SQL + """)
SELECT OBJECTID,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(OBJECTID AS VARCHAR)), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
FROM c
"""

HOOD_CROSSTAB_SQL = """
WITH used AS (SELECT HOOD_158, MCI_CATEGORY FROM crimes WHERE HOOD_158 IS NOT NULL AND MCI_CATEGORY IS NOT NULL),
     xs AS (SELECT DISTINCT HOOD_158 FROM used), ys AS (SELECT DISTINCT MCI_CATEGORY FROM used),
     cells AS (SELECT HOOD_158, MCI_CATEGORY, count(*) AS n FROM used GROUP BY ALL)
SELECT xs.HOOD_158, ys.MCI_CATEGORY, coalesce(cells.n, 0) AS n
FROM xs CROSS JOIN ys LEFT JOIN cells USING (HOOD_158, MCI_CATEGORY)
"""

CONFUSION_MATRIX_SQL = """
WITH rows AS (SELECT PREMISES_TYPE, MCI_CATEGORY FROM crimes
              WHERE PREMISES_TYPE IS NOT NULL AND MCI_CATEGORY IS NOT NULL),
     counts AS (SELECT PREMISES_TYPE, MCI_CATEGORY, count(*) AS n FROM rows GROUP BY ALL),
     best AS (SELECT PREMISES_TYPE, arg_min(MCI_CATEGORY, (-n, MCI_CATEGORY)) AS predicted
              FROM counts GROUP BY PREMISES_TYPE),
     pred AS (SELECT MCI_CATEGORY AS label, predicted FROM rows JOIN best USING (PREMISES_TYPE)),
     classes AS (SELECT label AS c FROM pred UNION SELECT predicted FROM pred),
     cells AS (SELECT label, predicted, count(*) AS n FROM pred GROUP BY ALL)
SELECT a.c AS true_category, b.c AS predicted_category, coalesce(cells.n, 0) AS n
FROM classes a CROSS JOIN classes b
LEFT JOIN cells ON cells.label = a.c AND cells.predicted = b.c
"""

HOUR_WEEKDAY_PIVOT_SQL = """
WITH r AS (
  SELECT CASE WHEN regexp_full_match(trim(OCC_HOUR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trunc(TRY_CAST(trim(OCC_HOUR) AS DECIMAL(38, 10))) AS INTEGER) END AS hour,
         trim(OCC_DOW) AS dow FROM crimes)
SELECT hour,
       nullif(count(*) FILTER (WHERE dow = 'Sunday'), 0) AS sunday,
       nullif(count(*) FILTER (WHERE dow = 'Monday'), 0) AS monday,
       nullif(count(*) FILTER (WHERE dow = 'Tuesday'), 0) AS tuesday,
       nullif(count(*) FILTER (WHERE dow = 'Wednesday'), 0) AS wednesday,
       nullif(count(*) FILTER (WHERE dow = 'Thursday'), 0) AS thursday,
       nullif(count(*) FILTER (WHERE dow = 'Friday'), 0) AS friday,
       nullif(count(*) FILTER (WHERE dow = 'Saturday'), 0) AS saturday
FROM r
WHERE hour IS NOT NULL
  AND dow IN ('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday')
GROUP BY hour
"""

LABEL_INDEX_SQL = """
WITH c AS (""" + CLEAN_SQL + """), counted AS (
  SELECT MCI_CATEGORY, count(*) AS count FROM c WHERE MCI_CATEGORY IS NOT NULL GROUP BY ALL)
SELECT MCI_CATEGORY, count,
       CAST(row_number() OVER (ORDER BY count DESC, MCI_CATEGORY) - 1 AS DOUBLE) AS label
FROM counted
"""
