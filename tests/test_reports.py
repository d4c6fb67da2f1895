"""Page-level reports carry the same numbers as the individual jobs."""

from __future__ import annotations

import pytest

from quarry.plans import crashes, reports


@pytest.mark.parametrize("which", ["small", "odd"])
def test_dashboard_sections_match_jobs(spark, request, which):
    source = request.getfixturevalue(which)
    page = reports.dashboard(spark, source).collect()
    overview = crashes.overview(spark, source).first()
    head = {r.item: r for r in page if r.section == "overview"}
    assert head["rows"].value == overview.rows and head["crash_types"].value == overview.crash_types
    assert head["date_span"].text == f"{overview.first_day} - {overview.last_day}"
    weekday = {int(r.item): r.value for r in page if r.section == "weekday_counts"}
    assert weekday == {r.crash_day_of_week: r["count"] for r in crashes.weekday_counts(spark, source).collect()}
    share = {r.item: r.value for r in page if r.section == "label_share"}
    assert share == pytest.approx({r.crash_type: r.percent for r in crashes.type_share(spark, source).collect()})
    grid = {(int(r.column_name), int(r.item)): r.value for r in page if r.section == "hour_weekday"}
    pivot = crashes.hour_weekday_pivot(spark, source).collect()
    expected = {(r.crash_hour, d): r[f"d{d}"] for r in pivot for d in range(1, 8) if r[f"d{d}"] is not None}
    assert grid == expected


def test_eda_report_sections(spark, small):
    page = reports.eda_report(spark, small).collect()
    sections = {r.section for r in page}
    assert sections == {"column_profile", "numeric_summary", "categorical_summary", "value_counts",
                        "histogram", "cramers_v"}
    v = {r.column_name: r.value for r in page if r.section == "cramers_v"}
    assert v == pytest.approx({r.column_name: r.cramers_v for r in crashes.cramers_v(spark, small).collect()})
