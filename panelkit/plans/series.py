"""Series jobs: every version of the panel's values, series without gaps, breaks in series, and replayed forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.history import HISTORY_COLUMNS, as_of, value_versions
from panelkit.operators.series import backtest, breaks, fill_gaps
from panelkit.plans.common import load_panel
from panelkit.session import job_dir
from panelkit.sources.tables import read_table


def panel_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every panel value with the releases it was valid for; written to ``<out>/history``.

    The table is partitioned by indicator_code, as the curated panel is, so that one indicator's history
    is read from its own folder.
    """
    out = job_dir(spark, "panel_history", out_dir)
    versions = value_versions(read_table(spark, data_dir, "observations"))
    versions.hint("rebalance", "indicator_code").write.mode("overwrite").partitionBy("indicator_code").parquet(f"{out}/history")
    return read_history(spark, f"{out}/history")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A written history."""
    schema = "country_code string, indicator_code string, year int, value double, valid_from string, valid_to string"
    return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS)


def panel_as_of(spark: SparkSession, history_path: str, release: str) -> DataFrame:
    """The panel's keys and values as they stood after ``release``, from a written history."""
    return as_of(read_history(spark, history_path), release)


def fill_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series year by year from its first to its last reported value, missing years interpolated."""
    return fill_gaps(load_panel(spark, data_dir))


def series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year in which each series jumps away from its own trend, the jump, and how much of the error it explains."""
    return breaks(load_panel(spark, data_dir))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator, how well a straight-line trend forecasts its series, against repeating the last value."""
    return backtest(load_panel(spark, data_dir))
