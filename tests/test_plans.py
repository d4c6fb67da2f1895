"""Physical plans: scans read only the columns a job needs, and filters reach the Parquet reader."""

from __future__ import annotations

import re

from quarry.plans import crashes, crime


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_clean_reads_only_classifier_columns(spark, small):
    schemas = _read_schemas(_plan(crime.clean(spark, small)))
    assert schemas, "no parquet scan found"
    for s in schemas:
        cols = {f.split(":")[0] for f in s.split(",")}
        assert cols <= set(crime.CLEAN_COLUMNS)
        assert "LOCATION_TYPE" not in cols and "LAT_WGS84" not in cols


def test_weekday_counts_prunes_and_pushes_null_filter(spark, small):
    plan = _plan(crashes.weekday_counts(spark, small))
    assert _read_schemas(plan) == ["crash_day_of_week:int"]
    assert "PushedFilters: [IsNotNull(crash_day_of_week)]" in plan
