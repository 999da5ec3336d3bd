"""Trend jobs against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit.operators import panel as panel_ops
from panelkit.operators.regression import fit_linear, predict_linear, r2_by_group
from panelkit.plans import trends, trends_sql
from tests.oracle import assert_same_rows

CASES = [
    (trends.blend_indicators, trends_sql.BLEND_INDICATORS_SQL),
    (trends.holdout_split, trends_sql.HOLDOUT_SPLIT_SQL),
    (trends.holdout_split_before, trends_sql.HOLDOUT_SPLIT_BEFORE_SQL),
    (trends.build_trend_datasets, trends_sql.BUILD_TREND_DATASETS_SQL),
    (trends.encode_category, trends_sql.ENCODE_CATEGORY_SQL),
    (trends.labeled_points, trends_sql.LABELED_POINTS_SQL),
    (trends.trend_forecast, trends_sql.TREND_FORECAST_SQL),
    (trends.trend_forecast_before, trends_sql.TREND_FORECAST_BEFORE_SQL),
    (trends.predict_linear, trends_sql.PREDICT_LINEAR_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_trend_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=IDS[:4])
def test_trend_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def _panel(spark, rows):
    return spark.createDataFrame(
        [(c, f"name {c}", code, "n", y, v, "R1", None) for c, code, y, v in rows],
        "country_code string, country_name string, indicator_code string, indicator_name string, "
        "year int, value double, release_tag string, loaded_at timestamp")


def test_blend_matches_by_key_not_position(spark):
    left = [("A", "L", 2010, 10.0), ("A", "L", 2011, 20.0), ("B", "L", 2010, 30.0)]
    right = [("A", "R", 2010, 30.0), ("B", "R", 2010, 50.0), ("B", "R", 2011, 70.0)]
    got = panel_ops.blend_indicators(_panel(spark, left + right), "L", "R")
    assert sorted((r.country_code, r.year, r.value) for r in got.collect()) == [("A", 2010, 20.0), ("B", 2010, 40.0)]


def test_holdout_modes(spark):
    rows = _panel(spark, [("A", "X", y, 1.0) for y in (2011, 2012, 2013)])
    rest = {(r.year, r.split) for r in panel_ops.holdout_split(rows, 2012).collect()}
    before = {(r.year, r.split) for r in panel_ops.holdout_split(rows, 2012, train="before").collect()}
    assert rest == {(2011, "train"), (2012, "test"), (2013, "train")}
    assert before == {(2011, "train"), (2012, "test")}


def test_regression_worked_case(spark):
    # Years 2009-2012; economy A (index 0): 10, 12, 14, 17; B (index 1): 20, 22, 24, 25; 2012 held out.
    rows = [("d", "A", y, v, y - 2012, 0) for y, v in zip(range(2009, 2013), (10, 12, 14, 17))]
    rows += [("d", "B", y, v, y - 2012, 1) for y, v in zip(range(2009, 2013), (20, 22, 24, 25))]
    points = spark.createDataFrame(
        [(d, c, y, float(v), t, i, "test" if y == 2012 else "train") for d, c, y, v, t, i in rows],
        "dataset string, country_code string, year int, label double, t int, country_index int, split string")
    model = fit_linear(points.where(F.col("split") == "train")).first()
    assert model.n_train == 6
    assert model.coef_year == pytest.approx(2.0)
    assert model.coef_index == pytest.approx(10.0)
    assert model.intercept == pytest.approx(16.0)
    scored = predict_linear(points.where(F.col("split") == "test"), fit_linear(points.where(F.col("split") == "train")))
    assert sorted(r.prediction for r in scored.collect()) == pytest.approx([16.0, 26.0])
    assert r2_by_group(scored).first().r2 == pytest.approx(0.9375)


def test_collinear_or_tiny_training_gives_null_model(spark):
    points = spark.createDataFrame(
        [("d", "A", 2010, 1.0, -2, 0), ("d", "A", 2011, 2.0, -1, 0), ("d", "A", 2009, 3.0, -3, 0)],
        "dataset string, country_code string, year int, label double, t int, country_index int")
    model = fit_linear(points).first()
    assert model.coef_year is None and model.intercept is None


def test_forecast_from_written_files_equals_the_forecast(spark, sf001, out_dir):
    from tests.oracle import normalise
    trends.build_trend_datasets(spark, sf001, out_dir=out_dir)
    base = out_dir + "/trend/dataset=renewable"
    from_files = trends.trend_forecast_from_files(spark, base + "/split=train", base + "/split=test", "renewable")
    want = trends.trend_forecast(spark, sf001).where(F.col("dataset") == "renewable")
    assert normalise(from_files.collect()) == normalise(want.collect())
