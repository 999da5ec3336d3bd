"""Linear trend models per group, fitted from aggregated moments.

A model ``label = intercept + coef_year * t + coef_index * country_index`` is
fitted per dataset by ordinary least squares. The normal equations of a
two-feature model need only counts, means, population variances and
covariances, which Spark aggregates in one pass with partial aggregation, so
any number of datasets is fitted by one ``groupBy``; nothing but the
coefficients (one row per dataset) leaves the aggregation. The same moments
can be maintained by a streaming aggregation, which is how the streamed fit
equals the batch fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelkit.functions.stats import COLLINEAR_TOLERANCE, r_squared, two_feature_ols
from panelkit.operators.ordering import number_rows
from panelkit.session import ensure_checkpoint_dir

MODEL_COLUMNS = ["coef_year", "coef_index", "intercept"]


def encode_category(rows: DataFrame, group: str = "dataset", key: str = "country_code",
                    name: str = "country_index") -> DataFrame:
    """Zero-based rank of each ``key`` among its group's keys in code-point order.

    Distinct keys are numbered by a distributed global sort; each group's
    first position is subtracted (one row per group, broadcast).
    """
    keys = rows.select(group, key).distinct()
    numbered = number_rows(keys, [F.asc(group), F.asc(key)], name="_pos")
    starts = numbered.groupBy(group).agg(F.min("_pos").alias("_start"))
    return numbered.join(F.broadcast(starts), group).select(
        group, key, (F.col("_pos") - F.col("_start")).cast("int").alias(name))


def moment_aggregates(label: str = "label", a: str = "t", b: str = "country_index") -> list[Column]:
    """Aggregates that determine the two-feature least-squares fit."""
    return [
        F.count(F.lit(1)).alias("n_train"),
        F.avg(label).alias("_my"),
        F.avg(a).alias("_ma"),
        F.avg(b).alias("_mb"),
        F.var_pop(a).alias("_va"),
        F.var_pop(b).alias("_vb"),
        F.covar_pop(a, b).alias("_cab"),
        F.covar_pop(a, label).alias("_cay"),
        F.covar_pop(b, label).alias("_cby"),
    ]


def coefficients_from_moments(moments: DataFrame) -> DataFrame:
    """Replace the moment columns by coef_year, coef_index and intercept."""
    coef_a, coef_b, intercept = two_feature_ols(
        F.col("n_train"), F.col("_my"), F.col("_ma"), F.col("_mb"), F.col("_va"), F.col("_vb"),
        F.col("_cab"), F.col("_cay"), F.col("_cby"))
    moment_cols = ["_my", "_ma", "_mb", "_va", "_vb", "_cab", "_cay", "_cby"]
    return (moments.withColumn("coef_year", coef_a).withColumn("coef_index", coef_b)
            .withColumn("intercept", intercept).drop(*moment_cols))


def fit_linear(points: DataFrame, group: Sequence[str] = ("dataset",)) -> DataFrame:
    """OLS per group on (t, country_index) -> label; null when < 3 rows or collinear."""
    return coefficients_from_moments(points.groupBy(*group).agg(*moment_aggregates()))


def prediction(t: Column, index: Column) -> Column:
    """The model's value for features ``t`` and ``index``."""
    return F.col("intercept") + F.col("coef_year") * t + F.col("coef_index") * index


def predict_linear(points: DataFrame, models: DataFrame, group: Sequence[str] = ("dataset",)) -> DataFrame:
    """Score ``points`` with their group's model (one row per group, broadcast)."""
    group = list(group)
    scored = points.join(F.broadcast(models.select(*group, *MODEL_COLUMNS)), group, "left")
    return scored.withColumn("prediction", prediction(F.col("t"), F.col("country_index"))).drop(*MODEL_COLUMNS)


def r2_aggregates(label: str = "label", pred: str = "prediction") -> list[Column]:
    """n scored, SSE and SST (around the scored rows' mean) as aggregates."""
    err = F.col(label) - F.col(pred)
    return [
        F.count(F.lit(1)).alias("n_scored"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(label)).alias("_sst"),
    ]


def r2_from_aggregates(df: DataFrame) -> DataFrame:
    """Replace the SSE and SST aggregates by ``r2``."""
    return df.withColumn("r2", r_squared(F.col("_sse"), F.col("_sst"))).drop("_sse", "_sst")


def r2_by_group(scored: DataFrame, group: Sequence[str] = ("dataset",)) -> DataFrame:
    """1 - SSE / SST per group; null without rows, with SST 0 or without a model."""
    return r2_from_aggregates(scored.groupBy(*group).agg(*r2_aggregates()))


def solve_least_squares(moments: Sequence[Row], target: int, features: Sequence[int]) -> np.ndarray | None:
    """Coefficients of ``features`` and, last, the intercept, from the moments of every two columns.

    None when the cases don't determine them: too few cases, a constant feature, or features that are (numerically)
    a combination of others. Columns are scaled to unit variance first, so that their units don't matter.
    """
    if not moments or moments[0]["n"] <= len(features):
        return None
    size = 1 + max(m["right"] for m in moments)
    products, means, varies = np.zeros((size, size)), np.zeros(size), np.zeros(size, bool)
    for m in moments:
        products[m["left"], m["right"]] = products[m["right"], m["left"]] = m["product"]
        if m["left"] == m["right"]:
            means[m["left"]], varies[m["left"]] = m["mean_left"], m["min_left"] < m["max_left"]
    features = list(features)
    if not varies[features].all():
        return None
    scale = np.sqrt(products.diagonal()[features])
    together = products[np.ix_(features, features)] / scale[:, None] / scale
    if features and np.linalg.eigvalsh(together)[0] < COLLINEAR_TOLERANCE:
        return None
    coefficients = np.linalg.solve(together, products[features, target] / scale) / scale
    return np.append(coefficients, means[target] - coefficients @ means[features])


def fit_economy_effects(rows: DataFrame, year: int) -> DataFrame:
    """Per dataset, a level of its own for every economy and one common yearly slope.

    rows: dataset, split, country_code, year and value. Returns one row per dataset and economy: effect (its prediction
    for ``year``), n_train, actual (its test value), coef_year and r2. The slope comes from each economy's deviations
    from its own means, so one aggregation per economy and one per dataset fit any number of levels.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    train = F.col("split") == "train"
    t, y = F.when(train, (F.col("year") - year).cast("double")), F.when(train, F.col("value"))
    economies = rows.groupBy("dataset", "country_code").agg(
        F.count(t).alias("n_train"), F.avg(t).alias("_t"), F.avg(y).alias("_y"), (F.count(t) * F.var_pop(t)).alias("_tt"),
        (F.count(t) * F.covar_pop(t, y)).alias("_ty"), F.max(F.when(~train, F.col("value"))).alias("actual"),
    ).checkpoint(eager=True)
    slopes = economies.groupBy("dataset").agg(F.try_divide(F.sum("_ty"), F.sum("_tt")).alias("coef_year"))
    effects = economies.join(slopes, "dataset").withColumn("effect", F.col("_y") - F.col("coef_year") * F.col("_t"))
    scored = effects.where(F.col("actual").isNotNull() & F.col("effect").isNotNull())
    fits = r2_by_group(scored.select("dataset", F.col("actual").alias("label"), F.col("effect").alias("prediction")))
    return effects.join(fits, "dataset", "left").select("dataset", "country_code", "effect", "n_train", "actual", "coef_year", "r2")
