"""Streamed trend models: scoring held-out rows and fitting on training rows.

Rows arrive as headerless ';' files (value;year;country_code;country). The
economy index is fixed before the stream starts (a static table joined to
every micro-batch). Scoring appends to a Parquet sink; the running R-squared
and the streamed fit are complete-mode aggregations of a handful of moments,
so their state is one row per dataset however many rows arrive, and after
every trigger they equal a batch computation over the rows seen so far.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from panelkit.operators.regression import (
    MODEL_COLUMNS,
    coefficients_from_moments,
    moment_aggregates,
    r2_aggregates,
    r2_from_aggregates,
)
from panelkit.operators.regression import encode_category
from panelkit.operators.sizing import broadcast_if_small
from panelkit.plans.trends import HOLDOUT_YEAR, checkpointed_trend_rows, forecast_from_rows
from panelkit.session import job_dir
from panelkit.sources.schemas import TREND_ROWS


@dataclass
class TrendModel:
    """A fitted trend model of one dataset and its economy index."""
    dataset: str
    coef_year: float | None
    coef_index: float | None
    intercept: float | None
    index: DataFrame          # country_code, country_index


def batch_model(spark: SparkSession, data_dir: str, dataset: str, year: int = HOLDOUT_YEAR) -> TrendModel:
    """The batch forecast's model and economy index for one dataset (one pass)."""
    models, _, index = forecast_from_rows(checkpointed_trend_rows(spark, data_dir, year), "rest", year)
    # Static side of every micro-batch's join: materialised once.
    index = index.where(F.col("dataset") == dataset).select("country_code", "country_index").checkpoint(eager=True)
    row = models.where(F.col("dataset") == dataset).first()
    if row is None:
        return TrendModel(dataset, None, None, None, index)
    return TrendModel(dataset, row["coef_year"], row["coef_index"], row["intercept"], index)


def labeled_index(spark: SparkSession, data_dir: str, dataset: str, year: int = HOLDOUT_YEAR) -> DataFrame:
    """country_code -> country_index of one dataset, fixed before a stream starts."""
    rows = checkpointed_trend_rows(spark, data_dir, year)
    index = encode_category(rows).where(F.col("dataset") == dataset).select("country_code", "country_index")
    return index.checkpoint(eager=True)


def _rows_stream(spark: SparkSession, source_dir: str, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.option("mode", "FAILFAST").schema(TREND_ROWS)
        .option("sep", ";")
        .option("header", False)
        .option("maxFilesPerTrigger", files_per_trigger)
        .csv(source_dir)
    )


def _with_features(rows: DataFrame, index: DataFrame, year: int) -> DataFrame:
    return rows.join(broadcast_if_small(index), "country_code", "left").select(
        "country_code", "year", F.col("value").alias("label"),
        (F.col("year") - year).alias("t"), "country_index")


def _score(points: DataFrame, model: TrendModel) -> DataFrame:
    def lit(x):
        return F.lit(x).cast("double")
    pred = lit(model.intercept) + lit(model.coef_year) * F.col("t") + lit(model.coef_index) * F.col("country_index")
    return points.withColumn("prediction", pred)


def _run(queries: Sequence[StreamingQuery], timeout: float | None) -> None:
    """Wait for all queries; when one fails or takes too long, the others are stopped as well."""
    until = None if timeout is None else time.monotonic() + timeout
    try:
        for query in queries:
            if until is None:
                query.awaitTermination()
            elif not query.awaitTermination(max(1, int(until - time.monotonic()))):
                raise TimeoutError(f"stream did not finish within {timeout} s")
            if query.exception():
                raise query.exception()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _trigger(writer, available_now: bool, processing_time: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)


def _publish(result: DataFrame, path: str, dataset: str, batch_id: int) -> None:
    """Write a trigger's result over the one before the last, so that a complete one can always be read."""
    result = result.select(F.lit(dataset).alias("dataset"), F.lit(batch_id).cast("long").alias("batch_id"), *result.columns)
    result.coalesce(1).write.mode("overwrite").parquet(f"{path}/{batch_id % 2}")


def _latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The result of the last trigger; no rows before the first one."""
    published = spark.createDataFrame([], schema)
    for turn in (0, 1):
        try:
            published = published.unionByName(spark.read.schema(schema).parquet(f"{path}/{turn}"))
        except AnalysisException:
            continue
    return published.orderBy(F.desc("batch_id")).limit(1)


def start_running_r2(scored: DataFrame, model: TrendModel, out: str, available_now: bool = True,
                     processing_time: str = "1 second"):
    """Start publishing R-squared over all rows scored so far, once per trigger,
    under ``<out>/r2`` (complete-mode aggregation of a few sums); see ``latest_r2``."""
    running = r2_from_aggregates(scored.agg(*r2_aggregates()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(batch.select("n_scored", "r2"), f"{out}/r2", model.dataset, batch_id)

    writer = (running.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{out}/checkpoints/r2"))
    return _trigger(writer, available_now, processing_time).start()


def scored_stream(spark: SparkSession, model: TrendModel, source_dir: str, files_per_trigger: int = 1,
                  year: int = HOLDOUT_YEAR) -> DataFrame:
    """Rows arriving in ``source_dir`` with their model prediction."""
    return _score(_with_features(_rows_stream(spark, source_dir, files_per_trigger), model.index, year), model)


def start_trend_scoring(spark: SparkSession, model: TrendModel, source_dir: str, out: str,
                        files_per_trigger: int = 1, available_now: bool = True,
                        processing_time: str = "1 second", year: int = HOLDOUT_YEAR):
    """Start scoring files as they arrive: (sink query, running R-squared query).

    Scored rows are appended to the Parquet sink ``<out>/scored`` (exactly once
    through its checkpoint). With ``available_now=False`` both queries keep
    running on a ``processing_time`` trigger.
    """
    scored = scored_stream(spark, model, source_dir, files_per_trigger, year)
    sink = _trigger(
        scored.select("country_code", "year", "label", "prediction").writeStream
        .format("parquet").option("path", f"{out}/scored")
        .option("checkpointLocation", f"{out}/checkpoints/scored"),
        available_now, processing_time).start()
    return sink, start_running_r2(scored, model, out, available_now, processing_time)


def start_trend_fit(spark: SparkSession, index: DataFrame, dataset: str, source_dir: str, out: str,
                    files_per_trigger: int = 1, available_now: bool = True,
                    processing_time: str = "1 second", year: int = HOLDOUT_YEAR):
    """Start fitting on training files as they arrive; coefficients are published
    per trigger under ``<out>/fit``."""
    points = _with_features(_rows_stream(spark, source_dir, files_per_trigger), index, year)
    moments = points.agg(*moment_aggregates())

    def publish(batch: DataFrame, batch_id: int) -> None:
        fit = coefficients_from_moments(batch).select("n_train", *MODEL_COLUMNS)
        _publish(fit, f"{out}/fit", dataset, batch_id)

    writer = (moments.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{out}/checkpoints/fit"))
    return _trigger(writer, available_now, processing_time).start()


def latest_r2(spark: SparkSession, out: str, dataset: str) -> DataFrame:
    """The running R-squared published after the last trigger (n 0 before any file)."""
    last = _latest(spark, f"{out}/r2", "dataset string, batch_id long, n_scored long, r2 double")
    if last.isEmpty():
        return spark.createDataFrame([(dataset, 0, None)], "dataset string, n_scored long, r2 double")
    return last.select(F.lit(dataset).alias("dataset"), "n_scored",
                       "r2")


def stream_trend_scoring(spark: SparkSession, data_dir: str, source_dir: str, dataset: str = "renewable",
                         out_dir: str | None = None, files_per_trigger: int = 1, timeout: float | None = None,
                         year: int = HOLDOUT_YEAR) -> DataFrame:
    """Score held-out rows arriving as files with the batch model; keep a running R-squared.

    Scored rows are appended to ``<out>/scored``; the R-squared over all rows
    scored so far is published per trigger under ``<out>/r2``; see ``latest_r2``.
    """
    out = job_dir(spark, "stream_trend_scoring", out_dir)
    model = batch_model(spark, data_dir, dataset, year)
    _run(start_trend_scoring(spark, model, source_dir, out, files_per_trigger, year=year), timeout)
    scored_rows = spark.read.schema("country_code string, year int, label double, prediction double").parquet(
        f"{out}/scored")
    return scored_rows.select("country_code", "year", "label",
                              "prediction")


def stream_r2(spark: SparkSession, data_dir: str, source_dir: str, dataset: str = "nuclear",
              out_dir: str | None = None, files_per_trigger: int = 1, timeout: float | None = None,
              year: int = HOLDOUT_YEAR) -> DataFrame:
    """R-squared of the fixed batch model over all held-out rows streamed so far."""
    out = job_dir(spark, "stream_r2", out_dir)
    model = batch_model(spark, data_dir, dataset, year)
    _run([start_running_r2(scored_stream(spark, model, source_dir, files_per_trigger, year), model, out)], timeout)
    return latest_r2(spark, out, dataset)


def stream_trend_fit(spark: SparkSession, data_dir: str, source_dir: str, dataset: str = "exhaustible",
                     out_dir: str | None = None, files_per_trigger: int = 1, timeout: float | None = None,
                     year: int = HOLDOUT_YEAR) -> DataFrame:
    """Fit the trend model on training rows arriving as files.

    The state is the model's moments; after each trigger the coefficients,
    published under ``<out>/fit``, equal a batch fit on the rows
    seen so far, whatever their order or split into files.
    """
    out = job_dir(spark, "stream_trend_fit", out_dir)
    index = labeled_index(spark, data_dir, dataset, year)
    _run([start_trend_fit(spark, index, dataset, source_dir, out, files_per_trigger, year=year)], timeout)
    last = _latest(spark, f"{out}/fit", "dataset string, batch_id long, n_train long, coef_year double, "
                                        "coef_index double, intercept double")
    if last.isEmpty():
        return spark.createDataFrame([(dataset, 0, None, None, None)],
                                     "dataset string, n_train long, coef_year double, coef_index double, "
                                     "intercept double")
    return last.select("dataset", "n_train", *("coef_year", "coef_index", "intercept"))

