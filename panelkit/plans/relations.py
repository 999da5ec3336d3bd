"""How indicators go together: regression on others, correlations, and agreement of their tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.stats import r_squared
from panelkit.operators.moments import correlation, gather_cases, number_columns, pair_counts, pair_moments
from panelkit.operators.panel import select_indicators
from panelkit.operators.regression import solve_least_squares
from panelkit.operators.series import reported
from panelkit.plans.common import load_panel
from panelkit.plans.tiers import cluster_all_indicators
from panelkit.session import job_dir

CASE = ["country_code", "year"]
DEATH_RATE = "PO.MORT.CRD"
EXPLAINING = ("EN.POW.ACC.PC", "EN.FUEL.CLN.PC", "EC.GNI.CUR")
HOLDOUT_YEAR = 2012


def _written(spark: SparkSession, table: DataFrame, job: str, name: str) -> DataFrame:
    """``table`` written once to the shared folder, for jobs that read it more than once."""
    path = f"{job_dir(spark, job)}/{name}"
    table.write.parquet(path)
    return spark.read.parquet(path)


def _named(pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Put the names of ``columns`` back on left and right places, prefixed by their side."""
    for side in ("left", "right"):
        names = [F.col(c).alias(f"{side}_{c}") for c in columns.columns if c != "place"]
        pairs = pairs.join(columns.select(F.col("place").alias(side), *names), side).drop(side)
    return pairs


def indicator_regression(spark: SparkSession, data_dir: str, target: str = DEATH_RATE,
                         features: Sequence[str] = EXPLAINING, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Explain ``target`` by any other indicators across economies and years, and test the fit on the held-out year.

    Cases are economies and years with a value of every indicator named. One row per feature and one for the
    intercept: term, coefficient, and the fit's n_train, n_test and r2. Coefficients and r2 are null
    when the training cases don't determine them.
    """
    features = list(dict.fromkeys(features))
    codes = sorted({target, *features})
    place = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("indicator_code")) - 1
    cells = select_indicators(load_panel(spark, data_dir), codes).where(F.col("value").isNotNull())
    cases = gather_cases(cells.withColumn("place", place), CASE).where(F.size("cells") == len(codes))
    cases = _written(spark, cases, "indicator_regression", "cases")

    # One row for every two indicators named.
    rows = pair_moments(cases.where(F.col("year") != year)).collect()
    fit = solve_least_squares(rows, codes.index(target), [codes.index(f) for f in features])
    n_train = rows[0]["n"] if rows else 0

    values = F.transform(F.array_sort("cells"), lambda c: c["value"])
    test = cases.where(F.col("year") == year).select(values.alias("x")).select("x", F.col("x")[codes.index(target)].alias("y"))
    coefficients = [None] * (len(features) + 1)
    error = F.lit(None).cast("double")
    if fit is not None:
        coefficients = fit.tolist()
        error = F.col("y") - F.lit(coefficients[-1])
        for feature, coefficient in zip(features, coefficients):
            error = error - F.col("x")[codes.index(feature)] * coefficient
    score = test.agg(F.count(F.lit(1)).alias("n_test"), r_squared(F.sum(error * error), F.var_pop("y") * F.count("y")).alias("r2"))
    terms = spark.createDataFrame(list(zip([*features, "intercept"], coefficients)), "term string, coefficient double")
    return terms.join(score).select("term", "coefficient", F.lit(n_train).cast("long").alias("n_train"), "n_test", "r2")


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's correlation of every two indicators over the economies and years that both report.

    One row per two indicators with such a match: left_code, right_code, their number n, and the correlation.
    """
    cells = _written(spark, reported(load_panel(spark, data_dir)).select(*CASE, "indicator_code", "value"), "indicator_correlations", "cells")
    columns = number_columns(cells, "indicator_code")
    found = correlation(pair_moments(gather_cases(cells.join(columns, "indicator_code"), CASE)))
    return _named(found.where("left < right"), columns).select(
        F.col("left_indicator_code").alias("left_code"), F.col("right_indicator_code").alias("right_code"), "n", "correlation")


def tier_agreement(tiers: DataFrame) -> DataFrame:
    """tiers: indicator_code, country_code and cluster. Counts, for every two indicators, the pairs of economies that share
    a tier in either or both.

    No pair of economies is ever made. The economies that two indicators have in common are counted by their two
    tiers, and a cell of m economies holds m (m - 1) / 2 pairs.
    """
    columns = number_columns(tiers, ["indicator_code", "cluster"])
    cells = tiers.join(columns, ["indicator_code", "cluster"]).withColumn("value", F.lit(1.0))
    table = _named(pair_counts(gather_cases(cells, ["country_code"])), columns).where("left_indicator_code < right_indicator_code")
    pairs = lambda m: (F.col(m) * (F.col(m) - 1) / 2).cast("long")
    both = ["left_indicator_code", "right_indicator_code"]
    by_side = {side: table.groupBy(*both, f"{side}_cluster").agg(F.sum("n").alias("m")).groupBy(*both).agg(F.sum(pairs("m")).alias(f"same_{side}"))
               for side in ("left", "right")}
    found = table.groupBy(*both).agg(F.sum("n").alias("n_economies"), F.sum(pairs("n")).alias("same_both"))
    return (
        found.where("n_economies > 1").withColumn("n_pairs", pairs("n_economies")).join(by_side["left"], both).join(by_side["right"], both)
        .select(F.col(both[0]).alias("left_code"), F.col(both[1]).alias("right_code"), "n_economies", "n_pairs",
                "same_left", "same_right", "same_both", (F.col("same_both") / F.col("n_pairs")).alias("share_both")))


def indicator_tier_agreement(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None, k: int = 3) -> DataFrame:
    """How often two economies share a tier in both of two indicators, for every two of ``codes`` (default: all)."""
    tiers = cluster_all_indicators(spark, data_dir, k=k)
    if codes is not None:
        tiers = select_indicators(tiers, codes)
    return tier_agreement(_written(spark, tiers.select("indicator_code", "country_code", "cluster"), "indicator_tier_agreement", "tiers"))
