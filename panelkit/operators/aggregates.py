"""Keyed aggregates over the panel: totals, means, spreads, counts, coverage.

All of them are ``groupBy().agg()`` with partial aggregation before the
shuffle; none collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_count_by_key(rows: DataFrame, key: str = "country_code", value: str = "value") -> DataFrame:
    """Sum and count of non-null values per key; the sum is null when all are null."""
    return rows.groupBy(key).agg(
        F.sum(F.col(value).cast("double")).alias("total"),
        F.count(value).alias("n"),
    )


def mean_by_key(rows: DataFrame, key: str = "country_code", value: str = "value") -> DataFrame:
    """Plain mean of the non-null values per key; keys without a value are absent."""
    return (
        rows.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.avg(value).alias("mean_value"))
    )


def economy_means(panel: DataFrame) -> DataFrame:
    """Per (indicator_code, country_code): mean of the non-null values and the
    least non-null name among the rows used."""
    return (
        panel.where(F.col("value").isNotNull())
        .groupBy("indicator_code", "country_code")
        .agg(F.avg("value").alias("mean_value"), F.min("country_name").alias("country_name"))
    )


def column_stats(means: DataFrame, value: str = "mean_value", by: list[str] | None = None) -> DataFrame:
    """n, mean, sample variance and sample standard deviation of ``value``.

    Variance and sd are null below two rows; everything but n is null for none.
    """
    aggs = [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_samp(value).alias("variance"),
        F.stddev_samp(value).alias("sd"),
    ]
    return means.groupBy(*by).agg(*aggs) if by else means.agg(*aggs)


def distinct_entities(observations: DataFrame) -> DataFrame:
    """Every distinct country_code with its least non-null name and name count."""
    return observations.groupBy("country_code").agg(
        F.min("country_name").alias("country_name"),
        F.count_distinct("country_name").alias("n_names"),
    )


def name_conflicts(observations: DataFrame) -> DataFrame:
    """Codes whose non-null names are not all equal, with those names and row counts.

    Names are first reduced per (code, name) so a code's distinct-name list is
    bounded by its spellings, never by its row count.
    """
    per_name = observations.groupBy("country_code", "country_name").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_name.groupBy("country_code")
        .agg(
            F.sort_array(F.collect_list("country_name")).alias("names"),
            F.sum("_rows").alias("n_rows"),
        )
        .where(F.size("names") > 1)
    )


def entity_counts(rows: DataFrame) -> DataFrame:
    """Rows, exact distinct economies and rows with a value; zeros when empty."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("country_code").alias("n_economies"),
        F.count("value").alias("n_valued"),
    )


def approx_entity_counts(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per indicator: exact row count and a HyperLogLog++ distinct-economy estimate.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps estimates
    well inside 5% while the sketch stays a few kilobytes per indicator.
    """
    return observations.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("country_code", rsd).alias("n_economies_approx"),
    )


def indicator_coverage(panel: DataFrame) -> DataFrame:
    """Per indicator: name, rows, economies, null values, first and last year."""
    return panel.groupBy("indicator_code").agg(
        F.min("indicator_name").alias("indicator_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("country_code").alias("n_economies"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
