"""Laws of the tier, scaling and k-means jobs, and plan checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit.operators.kmeans import lloyd
from panelkit.operators.ordering import number_rows
from panelkit.plans import panel, tiers, trends


def _intervals(rows, value, cluster):
    spans = {}
    for r in rows:
        lo, hi = spans.get(r[cluster], (r[value], r[value]))
        spans[r[cluster]] = (min(lo, r[value]), max(hi, r[value]))
    return [spans[c] for c in sorted(spans)]


def test_tiers_are_ordered_disjoint_intervals(spark, sf001):
    rows = tiers.cluster_report(spark, sf001).collect()
    spans = _intervals(rows, "mean_value", "cluster")
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_zscores_have_mean_zero_and_sd_one(spark, sf001):
    z = tiers.standardize(spark, sf001).agg(F.avg("z"), F.stddev_samp("z")).first()
    assert z[0] == pytest.approx(0.0, abs=1e-5) and z[1] == pytest.approx(1.0, abs=1e-5)


def test_shift_is_constant(spark, sf001):
    gaps = {round(r.mean_value - r.shifted, 4) for r in tiers.shift_by_mean_ratio(spark, sf001).collect()}
    assert len(gaps) == 1


def test_scaling_worked_cases(spark):
    from panelkit.operators.tiers import scaled_means
    means = spark.createDataFrame([("X", c, v) for c, v in (("a", 10.0), ("b", 20.0), ("c", 30.0))],
                                  "indicator_code string, country_code string, mean_value double")
    got = {r.country_code: (r.scaled_value, r.shifted_value) for r in scaled_means(means).collect()}
    assert got == {"a": (-1.0, 8.0), "b": (0.0, 18.0), "c": (1.0, 28.0)}
    flat = spark.createDataFrame([("X", "a", 5.0), ("X", "b", 5.0), ("Y", "c", 7.0)],
                                 "indicator_code string, country_code string, mean_value double")
    assert {r.scaled_value for r in scaled_means(flat).collect()} == {0.0}


def test_kmeans_worked_case(spark):
    values = [1, 2, 3, 50, 51, 52, 98, 99, 100]
    pts = spark.createDataFrame([(str(v), [float(v)]) for v in values], "id string, features array<double>")
    result = lloyd(pts, [], dim=1, k=3, carry=["id"])
    labels = {r.id: r.cluster for r in result.labelled.collect()}
    assert [labels[str(v)] for v in values] == [0, 0, 0, 1, 1, 1, 2, 2, 2]
    assert [c[0] for c in next(iter(result.centres.values()))] == [2.0, 51.0, 99.0]


def test_reproducible_kmeans_ignores_partitioning(spark, sf001):
    base = {r.country_code: r.cluster for r in tiers.kmeans_reproducible(spark, sf001).collect()}
    rows = tiers.assembled_features(panel.load_panel(spark, sf001), tiers.DEFAULT_FEATURES)
    for parts in (1, 7):
        shuffled = rows.repartition(parts).orderBy(F.rand(parts))
        d = 2
        stats = shuffled.agg(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(d)],
                             *[F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in range(d)]).first()
        scaled = shuffled.select("country_code", F.array(*[
            (F.col("features")[i] - stats[f"m{i}"]) / stats[f"s{i}"] for i in range(d)]).alias("features"))
        got = {r.country_code: r.cluster for r in lloyd(scaled, [], dim=d, k=3, carry=["country_code"])
               .labelled.collect()}
        assert got == base


@pytest.mark.parametrize("init", ["spread", "mllib"])
def test_converged_kmeans_laws(spark, sf001, init):
    rows = tiers.kmeans_assign(spark, sf001, init=init).collect()
    centers = {}
    for r in rows:
        centers.setdefault(r.cluster, []).append(r.z)
    assert sorted(centers) == list(range(len(centers))) and len(centers) == 3
    means = {c: sum(v) / len(v) for c, v in centers.items()}
    assert [means[c] for c in sorted(means)] == sorted(means.values())
    for r in rows:
        assert r.center == pytest.approx(means[r.cluster], abs=1e-5)
        own = abs(r.z - means[r.cluster])
        assert all(own <= abs(r.z - m) * (1 + 1e-9) + 1e-9 for m in means.values())


def test_converged_kmeans_recovers_from_an_empty_start(spark):
    # An extreme outlier leaves the middle start centre without points.
    values = [0.0, 0.1, 0.2, 0.3, 100.0]
    pts = spark.createDataFrame([("g", str(i), [v]) for i, v in enumerate(values)],
                                "g string, id string, features array<double>")
    result = lloyd(pts, ["g"], dim=1, k=3, mode="converged", carry=["id"])
    assert len({r.cluster for r in result.labelled.collect()}) == 3


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"))
    rows = number_rows(df, [F.col("v")]).collect()
    assert sorted(r.position for r in rows) == list(range(1, 1001))
    assert all(r.position == r.v + 1 for r in rows)


def test_split_is_disjoint_and_complete(spark, sf001):
    rows = trends.holdout_split(spark, sf001).collect()
    assert {r.split for r in rows if r.year == 2012} == {"test"}
    assert {r.split for r in rows if r.year != 2012} == {"train"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [tiers.standardize, panel.select_indicator, panel.entity_counts])
def test_indicator_filter_reaches_the_scan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PushedFilters: [IsNotNull(country_code), IsNotNull(indicator_code), IsNotNull(year), " \
           "EqualTo(indicator_code,EN.P" in plan


def test_kmeans_literal_path_equals_join_path(spark, sf001, monkeypatch):
    from panelkit.operators import kmeans
    means = tiers.economy_means(panel.load_panel(spark, sf001)).select(
        "indicator_code", "country_code", F.array("mean_value").alias("features"))
    joined_first = {(r.indicator_code, r.country_code): r.cluster
                    for r in lloyd(means, ["indicator_code"], dim=1, k=3, carry=["country_code"]).labelled.collect()}
    monkeypatch.setattr(kmeans, "LITERAL_GROUPS", 10_000)
    literal = {(r.indicator_code, r.country_code): r.cluster
               for r in lloyd(means, ["indicator_code"], dim=1, k=3, carry=["country_code"]).labelled.collect()}
    assert literal == joined_first and len(literal) > 1000


@pytest.mark.parametrize("job", [tiers.cluster_report, tiers.cluster_report_raw_k4, tiers.kmeans_assign,
                                 tiers.country_tiers, tiers.cluster_tier_summary])
def test_unknown_indicator_gives_empty_tiers(spark, sf0001, job):
    assert job(spark, sf0001, indicator="NO.SUCH.CODE").count() == 0


def test_panel_curation_pre_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(panel.select_indicator(spark, sf001))
    assert "partial_max" in plan


def test_validation_streams_observations_through_broadcast_joins(spark, sf001):
    df = panel.quarantine_report(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 2
