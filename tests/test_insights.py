from __future__ import annotations

import pytest

from panelkit.plans import insights, insights_sql
from tests.oracle import assert_same_rows

CASES = [
    (insights.indicator_trend_by_economy, insights_sql.INDICATOR_TREND_BY_ECONOMY_SQL),
    (insights.release_revision_summary, insights_sql.RELEASE_REVISION_SUMMARY_SQL),
    (insights.area_rollup_check, insights_sql.AREA_ROLLUP_CHECK_SQL),
    (insights.peer_group_averages, insights_sql.PEER_GROUP_AVERAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_insights_match_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd, tol=1e-5)


def test_trend_slope_worked_case(spark, tmp_path):
    # Made-up releases: economy A rises by 2 a year; B has a single year.
    rows = [("A", "X", 2000, 1.0), ("A", "X", 2001, 3.0), ("A", "X", 2002, 5.0), ("B", "X", 2000, 4.0)]
    df = spark.createDataFrame(
        [(f"n{c}", c, "x", i, y, v, "R2019-03", None) for c, i, y, v in rows],
        "country_name string, country_code string, indicator_name string, indicator_code string, year int, "
        "value double, release_tag string, loaded_at timestamp")
    df.write.parquet(str(tmp_path / "observations.parquet"))
    got = {r.country_code: r.slope for r in insights.indicator_trend_by_economy(spark, str(tmp_path)).collect()}
    assert got == {"A": 2.0, "B": None}


@pytest.mark.parametrize("job,sql", [
    (insights.latest_values, insights_sql.LATEST_VALUES_SQL),
    (insights.tier_transitions, insights_sql.TIER_TRANSITIONS_SQL),
], ids=["latest_values", "tier_transitions"])
def test_more_insights_match_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)
