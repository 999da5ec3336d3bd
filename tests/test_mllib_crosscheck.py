"""The hand-built operators agree with MLlib's estimators on the same rows."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import  StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from panelkit.operators.aggregates import economy_means
from panelkit.operators.regression import fit_linear, predict_linear, r2_by_group
from panelkit.operators.tiers import scaled_means
from panelkit.plans import trends
from panelkit.plans.common import load_panel


def test_zscores_equal_standard_scaler(spark, sf001):
    means = economy_means(load_panel(spark, sf001).where(F.col("indicator_code") == "EN.POW.ACC.PC"))
    ours = {r.country_code: r.scaled_value for r in scaled_means(means).collect()}
    vectors = VectorAssembler(inputCols=["mean_value"], outputCol="v").transform(means)
    scaler = StandardScaler(inputCol="v", outputCol="z", withMean=True, withStd=True).fit(vectors)
    theirs = {r.country_code: r.z for r in scaler.transform(vectors)
              .select("country_code", vector_to_array("z")[0].alias("z")).collect()}
    assert ours.keys() == theirs.keys()
    for code, z in ours.items():
        assert z == pytest.approx(theirs[code], abs=1e-9)


def test_fit_and_r2_equal_linear_regression(spark, sf001):
    points = trends.labeled(trends.checkpointed_trend_rows(spark, sf001)).where(F.col("dataset") == "renewable")
    train = points.where(F.col("split") == "train")
    test = points.where(F.col("split") == "test")
    ours = fit_linear(train).first()
    vec = VectorAssembler(inputCols=["t", "country_index"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal") \
        .fit(vec.transform(train))
    assert ours.coef_year == pytest.approx(model.coefficients[0], rel=1e-6, abs=1e-9)
    assert ours.coef_index == pytest.approx(model.coefficients[1], rel=1e-6, abs=1e-9)
    assert ours.intercept == pytest.approx(model.intercept, rel=1e-6)
    r2_theirs = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="r2") \
        .evaluate(model.transform(vec.transform(test)))
    r2_ours = r2_by_group(predict_linear(test, fit_linear(train))).first().r2
    assert r2_ours == pytest.approx(r2_theirs, rel=1e-6, abs=1e-9)
