"""Tier jobs against their reference SQL and the k-means laws."""

from __future__ import annotations

import pytest

from panelkit.plans import tiers, tiers_sql
from tests.oracle import assert_same_rows

CASES = [
    (tiers.cluster_report, tiers_sql.CLUSTER_REPORT_SQL),
    (tiers.cluster_report_shifted, tiers_sql.CLUSTER_REPORT_SHIFTED_SQL),
    (tiers.cluster_report_raw_k4, tiers_sql.CLUSTER_REPORT_RAW_K4_SQL),
    (tiers.cluster_tier_summary, tiers_sql.CLUSTER_TIER_SUMMARY_SQL),
    (tiers.cluster_wcss, tiers_sql.CLUSTER_WCSS_SQL),
    (tiers.cluster_scatter_data, tiers_sql.CLUSTER_SCATTER_DATA_SQL),
    (tiers.preview_rows, tiers_sql.PREVIEW_ROWS_SQL),
    (tiers.standardize, tiers_sql.STANDARDIZE_SQL),
    (tiers.shift_by_mean_ratio, tiers_sql.SHIFT_BY_MEAN_RATIO_SQL),
    (tiers.scan_cluster_report, tiers_sql.SCAN_CLUSTER_REPORT_SQL),
    (tiers.country_tiers, tiers_sql.COUNTRY_TIERS_SQL),
    (tiers.region_tier_profile, tiers_sql.REGION_TIER_PROFILE_SQL),
    (tiers.cluster_all_indicators, tiers_sql.CLUSTER_ALL_INDICATORS_SQL),
    (tiers.assemble_features, tiers_sql.ASSEMBLE_FEATURES_SQL),
    (tiers.kmeans_reproducible, tiers_sql.KMEANS_REPRODUCIBLE_SQL),
    (tiers.cluster_map_layers, tiers_sql.CLUSTER_MAP_LAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tier_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_tier_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", [(tiers.cluster_all_indicators, tiers_sql.CLUSTER_ALL_INDICATORS_SQL),
                                     (tiers.cluster_report, tiers_sql.CLUSTER_REPORT_SQL)],
                         ids=["cluster_all_indicators", "cluster_report"])
def test_reported_values_equal_the_sql_closely(spark, sf001, job, sql):
    # Sums taken in another order differ in the last digits only, money-scale means included.
    assert_same_rows(job(spark, sf001), sql, sf001, tol=1e-9)


def test_report_from_an_extract_equals_the_flagship(spark, odd, out_dir):
    from panelkit.plans import panel
    from tests.oracle import normalise
    panel.extract_indicator_series(spark, odd, out_dir=out_dir)
    from_extract = tiers.cluster_report_from_extract(spark, out_dir + "/EN.POW.ACC.PC.json")
    assert normalise(from_extract.collect()) == normalise(tiers.cluster_report(spark, odd).collect())
