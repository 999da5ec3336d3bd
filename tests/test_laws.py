"""Laws the jobs promise, checked on the test tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from panelkit.plans import panel, trends
from tests.oracle import normalise


def test_predictions_reproduce_the_forecast_r2(spark, sf001):
    forecast = {r.dataset: r.r2 for r in trends.trend_forecast(spark, sf001).collect()}
    scored = trends.predict_linear(spark, sf001).collect()
    for dataset, r2 in forecast.items():
        rows = [(r.label, r.prediction) for r in scored if r.dataset == dataset]
        mean = sum(y for y, _ in rows) / len(rows)
        sse = sum((y - p) ** 2 for y, p in rows)
        sst = sum((y - mean) ** 2 for y, _ in rows)
        assert 1 - sse / sst == pytest.approx(r2, abs=1e-9)


def test_leak_free_training_drops_only_later_years(spark, sf001):
    rest = {r.dataset: r.n_train for r in trends.trend_forecast(spark, sf001).collect()}
    before = {r.dataset: r.n_train for r in trends.trend_forecast_before(spark, sf001).collect()}
    later = {r.dataset: r["count"] for r in trends.build_trend_datasets(spark, sf001)
             .where(F.col("year") > 2012).groupBy("dataset").count().collect()}
    assert all(before[d] + later.get(d, 0) == rest[d] for d in rest)


def test_name_extract_ignores_word_case(spark, odd):
    lower = panel.extract_indicators_by_name(spark, odd, word="poverty").collect()
    upper = panel.extract_indicators_by_name(spark, odd, word="POVERTY").collect()
    assert normalise(lower) == normalise(upper) and len(lower) > 0


def test_selection_does_not_repeat_rows(spark, odd):
    once = panel.select_indicator(spark, odd, codes=["EN.POW.ACC.PC"]).count()
    twice = panel.select_indicator(spark, odd, codes=["EN.POW.ACC.PC", "EN.POW.ACC.PC", "NOT.A.CODE"]).count()
    assert once == twice > 0
    assert panel.select_indicator(spark, odd, codes=[]).count() == 0
