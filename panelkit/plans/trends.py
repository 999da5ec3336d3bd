"""Trend datasets and forecasts over generation shares.

``build_trend_datasets`` derives three yearly series per economy: renewable
(mean of the hydro and gas shares), exhaustible (mean of coal and oil) and
nuclear, matched by (economy, year) rather than by row position, and splits
each at the holdout year. ``trend_forecast`` fits one linear model per dataset
on the training rows (features: years from the holdout and a zero-based
economy index) and reports the held-out R-squared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelkit.operators import panel as panel_ops
from panelkit.operators.regression import encode_category as encode
from panelkit.operators.regression import fit_economy_effects, fit_linear, predict_linear as predict, r2_by_group
from panelkit.plans.common import load_panel
from panelkit.session import ensure_checkpoint_dir, job_dir
from panelkit.sources.delimited import write_delimited

HOLDOUT_YEAR = 2012
# Dataset name -> the generation-share indicators it averages.
TREND_DATASETS = {
    "renewable": ("EN.GEN.HYD.PC", "EN.GEN.GAS.PC"),
    "exhaustible": ("EN.GEN.COL.PC", "EN.GEN.OIL.PC"),
    "nuclear": ("EN.GEN.NUC.PC",),
}


def blend_indicators(spark: SparkSession, data_dir: str, left: str = "EN.GEN.HYD.PC",
                     right: str = "EN.GEN.GAS.PC") -> DataFrame:
    """Mean of two indicators per economy and year where both have a value."""
    return panel_ops.blend_indicators(load_panel(spark, data_dir), left, right)


def _holdout_rows(spark: SparkSession, data_dir: str, indicator: str) -> DataFrame:
    return (panel_ops.select_indicators(load_panel(spark, data_dir), [indicator])
            .where(F.col("value").isNotNull())
            .select("country_code", "country_name", "year", "value"))


def holdout_split(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  indicator: str = "EN.GEN.NUC.PC", year: int = HOLDOUT_YEAR, train: str = "rest") -> DataFrame:
    """Rows of one indicator labelled test (holdout year) or train; written as split=train|test."""
    out = job_dir(spark, "holdout_split", out_dir)
    rows = panel_ops.holdout_split(_holdout_rows(spark, data_dir, indicator), year, train)
    rows.write.mode("overwrite").partitionBy("split").parquet(f"{out}/splits")
    return rows


def holdout_split_before(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         indicator: str = "EN.GEN.NUC.PC", year: int = HOLDOUT_YEAR) -> DataFrame:
    """Leak-free split: years after the holdout are left out."""
    return holdout_split(spark, data_dir, out_dir, indicator, year, train="before")


def trend_rows(panel: DataFrame, datasets: dict[str, Sequence[str]] | None = None,
               year: int = HOLDOUT_YEAR) -> DataFrame:
    """dataset, split, country_code, country, year, value for every dataset row."""
    blended = panel_ops.blend_parts(panel, datasets or TREND_DATASETS)
    return panel_ops.holdout_split(blended, year).select(
        "dataset", "split", "country_code", F.col("country_name").alias("country"), "year", "value")


def build_trend_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         year: int = HOLDOUT_YEAR) -> DataFrame:
    """The three trend datasets, split at ``year``; writes value;year;country_code;country
    files under ``<out>/trend/dataset=<name>/split=<train|test>``."""
    out = job_dir(spark, "build_trend_datasets", out_dir)
    rows = trend_rows(load_panel(spark, data_dir), year=year)
    write_delimited(rows.select("value", "year", "country_code", "country", "dataset", "split"),
                    f"{out}/trend", sep=";", partition_by=["dataset", "split"])
    return rows


def labeled(rows: DataFrame, year: int = HOLDOUT_YEAR, index: DataFrame | None = None) -> DataFrame:
    """Label, t = year - holdout and the economy's index within its dataset.

    ``index`` (dataset, country_code, country_index) is built from ``rows``
    when not given.
    """
    index = encode(rows) if index is None else index
    return rows.join(index, ["dataset", "country_code"]).select(
        "dataset", "split", "country_code", "year", F.col("value").alias("label"),
        (F.col("year") - year).alias("t"), "country_index")


def checkpointed_trend_rows(spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Trend rows written once to the checkpoint folder; the forecast reads them three times."""
    ensure_checkpoint_dir(spark)
    return trend_rows(load_panel(spark, data_dir), year=year).checkpoint(eager=True)


def encode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based economy index per dataset, shared by its train and test rows."""
    return encode(trend_rows(load_panel(spark, data_dir)))


def labeled_points(spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Trend rows as label plus numeric features; test labels are kept."""
    return labeled(checkpointed_trend_rows(spark, data_dir, year), year)


def _datasets_frame(spark: SparkSession) -> DataFrame:
    schema = StructType([StructField("dataset", StringType(), False)])
    return spark.createDataFrame([(name,) for name in TREND_DATASETS], schema)


def forecast_from_rows(rows: DataFrame, train: str = "rest", year: int = HOLDOUT_YEAR
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(models per dataset, scored test rows, economy index) of the trend forecast."""
    index = encode(rows)
    points = labeled(rows, year, index)
    training = points.where(F.col("split") == "train")
    if train == "before":
        training = training.where(F.col("year") < year)
    models = fit_linear(training)
    scored = predict(points.where(F.col("split") == "test"), models)
    return models, scored, index


def forecast_models(spark: SparkSession, data_dir: str, train: str = "rest",
                    year: int = HOLDOUT_YEAR) -> tuple[DataFrame, DataFrame]:
    """(models per dataset, scored test rows) of the trend forecast."""
    models, scored, _ = forecast_from_rows(checkpointed_trend_rows(spark, data_dir, year), train, year)
    return models, scored


def trend_forecast(spark: SparkSession, data_dir: str, train: str = "rest",
                   year: int = HOLDOUT_YEAR) -> DataFrame:
    """Per dataset: training and test sizes, coefficients and held-out R-squared."""
    models, scored = forecast_models(spark, data_dir, train, year)
    fit = r2_by_group(scored).select("dataset", F.col("n_scored").alias("n_test"), "r2")
    report = (
        _datasets_frame(spark)
        .join(models, "dataset", "left")
        .join(fit, "dataset", "left")
        .select(
            "dataset",
            F.coalesce(F.col("n_train"), F.lit(0)).alias("n_train"),
            F.coalesce(F.col("n_test"), F.lit(0)).alias("n_test"),
            "coef_year",
            "coef_index",
            "intercept",
            "r2",
        )
    )
    return report


def trend_forecast_before(spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Leak-free forecast: train only on years before the holdout."""
    return trend_forecast(spark, data_dir, train="before", year=year)


def trend_economy_effects(spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Each trend dataset fitted with a level of its own for every economy and one yearly slope, scored on the held-out year."""
    return fit_economy_effects(trend_rows(load_panel(spark, data_dir), year=year), year)


def predict_linear(spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Every held-out row scored with its dataset's model."""
    _, scored = forecast_models(spark, data_dir, "rest", year)
    return scored.select("dataset", "country_code", "year", "label",
                         "prediction")


def trend_forecast_from_files(spark: SparkSession, train_path: str, test_path: str, dataset: str = "dataset",
                              year: int = HOLDOUT_YEAR) -> DataFrame:
    """The forecast of one dataset from its ';' train and test files
    (value;year;country_code;country, as ``build_trend_datasets`` writes them)."""
    from panelkit.sources.delimited import read_delimited
    from panelkit.sources.schemas import TREND_ROWS

    def rows(path: str, split: str) -> DataFrame:
        return read_delimited(spark, path, TREND_ROWS, sep=";").select(
            F.lit(dataset).alias("dataset"), F.lit(split).alias("split"), "country_code", "country", "year", "value")

    ensure_checkpoint_dir(spark)
    both = rows(train_path, "train").unionByName(rows(test_path, "test")).checkpoint(eager=True)
    models, scored, _ = forecast_from_rows(both, "rest", year)
    fit = r2_by_group(scored).select("dataset", F.col("n_scored").alias("n_test"), "r2")
    return models.join(fit, "dataset", "left").select(
        "dataset", "n_train", F.coalesce(F.col("n_test"), F.lit(0)).alias("n_test"),
        *("coef_year", "coef_index", "intercept", "r2"))
