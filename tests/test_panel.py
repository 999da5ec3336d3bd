"""Panel jobs against their reference SQL, plus the ingest and extract laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit.plans import panel, panel_sql
from panelkit.sources.panel_table import read_panel_table
from tests.oracle import assert_same_rows, duckdb_rows, normalise

CASES = [
    (panel.scan_indicators, panel_sql.SCAN_INDICATORS_SQL),
    (panel.ingest_panel, panel_sql.INGEST_PANEL_SQL),
    (panel.select_indicator, panel_sql.SELECT_INDICATOR_SQL),
    (panel.quarantine_report, panel_sql.QUARANTINE_REPORT_SQL),
    (panel.search_indicators, panel_sql.SEARCH_INDICATORS_SQL),
    (panel.project_observations, panel_sql.PROJECT_OBSERVATIONS_SQL),
    (panel.sum_count_by_key, panel_sql.SUM_COUNT_BY_KEY_SQL),
    (panel.mean_by_key, panel_sql.MEAN_BY_KEY_SQL),
    (panel.column_stats, panel_sql.COLUMN_STATS_SQL),
    (panel.attach_entity_names, panel_sql.ATTACH_ENTITY_NAMES_SQL),
    (panel.distinct_entities, panel_sql.DISTINCT_ENTITIES_SQL),
    (panel.name_conflicts, panel_sql.NAME_CONFLICTS_SQL),
    (panel.entity_counts, panel_sql.ENTITY_COUNTS_SQL),
    (panel.indicator_coverage, panel_sql.INDICATOR_COVERAGE_SQL),
    (panel.extract_indicator_series, panel_sql.EXTRACT_INDICATOR_SERIES_SQL),
    (panel.extract_indicators_by_name, panel_sql.EXTRACT_INDICATORS_BY_NAME_SQL),
    (panel.death_rate_ranking, panel_sql.DEATH_RATE_RANKING_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_panel_jobs_match_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_ingest_is_idempotent_and_partitioned(spark, odd, out_dir):
    first = panel.ingest_panel(spark, odd, out_dir=out_dir)
    rows = normalise(first.collect())
    again = panel.ingest_panel(spark, odd, out_dir=out_dir)
    assert normalise(again.collect()) == rows
    assert len(rows) == len({(r[0], r[2], r[4]) for r in rows})
    one = read_panel_table(spark, out_dir + "/panel").where(F.col("indicator_code") == "EN.POW.ACC.PC")
    assert "PartitionFilters: [isnotnull(indicator_code" in one._jdf.queryExecution().executedPlan().toString()
    quarantined = spark.read.parquet(out_dir + "/quarantine").count()
    assert quarantined == duckdb_rows(
        "SELECT count(*) FROM observations WHERE country_code IS NULL OR indicator_code IS NULL OR year IS NULL",
        odd)[0][0]


def test_approx_counts_within_five_percent(spark, odd):
    got = {r.indicator_code: (r.n_rows, r.n_economies_approx) for r in panel.approx_entity_counts(spark, odd).collect()}
    exact = duckdb_rows("SELECT indicator_code, count(*), count(DISTINCT country_code) FROM observations "
                        "GROUP BY indicator_code", odd)
    assert len(got) == len(exact)
    for code, n, d in exact:
        assert got[code][0] == n
        assert abs(got[code][1] - d) <= 0.05 * d


def test_series_extract_round_trips(spark, odd, out_dir):
    rows = panel.extract_indicator_series(spark, odd, out_dir=out_dir)
    back = panel.read_series_extract(spark, out_dir + "/EN.POW.ACC.PC.json")
    want = normalise((r.country_code, r.country, r.year, r.value) for r in rows.collect())
    assert normalise(back.collect()) == want


def test_unknown_code_gives_empty_extract(spark, odd, out_dir):
    rows = panel.extract_indicator_series(spark, odd, out_dir=out_dir, indicator="NO.SUCH.CODE")
    assert rows.count() == 0


def test_search_ignores_word_case(spark, odd):
    lower = normalise(panel.search_indicators(spark, odd, word="poverty").collect())
    upper = normalise(panel.search_indicators(spark, odd, word="POVERTY").collect())
    assert lower == upper and len(lower) == 2


def test_release_merge_matches_reference_sql_and_ingest(spark, odd, out_dir):
    merged = panel.panel_release_merge(spark, odd, out_dir=out_dir)
    assert_same_rows(merged, panel_sql.PANEL_RELEASE_MERGE_SQL, odd)
    final = read_panel_table(spark, out_dir + "/panel")
    assert normalise(final.collect()) == normalise(panel.ingest_panel(spark, odd).collect())
    assert sum(r.inserted for r in merged.collect()) == final.count()


def test_jobs_read_a_curated_panel_when_named(spark, odd, out_dir):
    from panelkit.plans.common import CURATED_PANEL_CONF
    panel.ingest_panel(spark, odd, out_dir=out_dir)
    spark.conf.set(CURATED_PANEL_CONF, out_dir + "/panel")
    try:
        curated = panel.mean_by_key(spark, odd)
        plan = curated._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(indicator_code" in plan
        assert_same_rows(curated, panel_sql.MEAN_BY_KEY_SQL, odd)
    finally:
        spark.conf.unset(CURATED_PANEL_CONF)


def test_quarantine_flags_made_up_bad_rows(spark, tmp_path, odd):
    # Made-up rows: an unknown indicator, an unknown economy, NaN and infinite values, a null key.
    for name in ("indicator_catalog", "countries", "areas"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    good = spark.read.parquet(odd + "/observations.parquet").where(
        F.col("year").isNotNull() & F.col("value").isNotNull()).limit(1).collect()[0]
    base = good.asDict()
    bad = [dict(base, indicator_code="NO.SUCH"), dict(base, country_code="ZZZ-9"),
           dict(base, value=float("nan")), dict(base, value=float("inf")), dict(base, year=None),
           dict(base, indicator_code="NO.SUCH", value=float("nan"))]
    rows = [base] + bad
    spark.createDataFrame(rows, spark.read.parquet(odd + "/observations.parquet").schema) \
        .write.parquet(str(tmp_path / "observations.parquet"))
    got = sorted(r.reason for r in panel.quarantine_report(spark, str(tmp_path)).collect())
    assert got == sorted(["unknown_indicator", "unknown_economy", "bad_value", "bad_value", "null_key",
                          "unknown_indicator"])


def test_extract_files_are_in_position_order(spark, sf001, out_dir):
    import glob
    import json
    panel.extract_indicator_series(spark, sf001, out_dir=out_dir)
    records = [json.loads(line) for f in sorted(glob.glob(out_dir + "/EN.POW.ACC.PC.json/part-*"))
               for line in open(f, encoding="utf-8")]
    want = [(r.country_code, r.year) for r in
            panel.series_rows(spark, sf001, "EN.POW.ACC.PC").orderBy("position").collect()]
    assert [(r["CountryCode"], r["Year"]) for r in records] == want


def test_a_release_delivered_again_changes_nothing(spark, odd, out_dir):
    from panelkit.operators.upsert import batch_changes, read_batches, store_batch
    rows = spark.read.parquet(odd + "/observations.parquet")
    first = rows.where(F.col("release_tag") == "R2019-03")
    second = rows.where(F.col("release_tag") == "R2019-06")
    for batch, release in enumerate([first, second, first]):
        store_batch(release, out_dir, batch)
    counts = normalise(batch_changes(read_batches(spark, out_dir)).collect())
    store_batch(second, out_dir, 1)
    assert normalise(batch_changes(read_batches(spark, out_dir)).collect()) == counts
    assert [tuple(c[1:]) for c in counts if c[0] == 2] == [(0, 0, 0)]


def test_keyed_totals_worked_case(spark):
    from panelkit.operators import aggregates
    rows = spark.createDataFrame([("A", 5.0), ("A", 2.0), ("B", 10.0), ("B", None), ("C", None)],
                                 "country_code string, value double")
    totals = {r.country_code: (r.total, r.n) for r in aggregates.sum_count_by_key(rows).collect()}
    assert totals == {"A": (7.0, 2), "B": (10.0, 1), "C": (None, 0)}
    means = {r.country_code: r.mean_value for r in aggregates.mean_by_key(rows).collect()}
    assert means == {"A": 3.5, "B": 10.0}
    stats = aggregates.column_stats(spark.createDataFrame([(10.0,), (20.0,), (30.0,)], "mean_value double")).first()
    assert (stats.n, stats.mean, stats.variance, stats.sd) == (3, 20.0, 100.0, 10.0)
    one = aggregates.column_stats(spark.createDataFrame([(10.0,)], "mean_value double")).first()
    assert (one.n, one.mean, one.variance, one.sd) == (1, 10.0, None, None)
