"""Panel jobs: ingest and validation, selections, keyed aggregates, extracts.

``ingest_panel`` curates the raw releases into the current panel (one row per
economy, indicator and year) and quarantines rows without a key; the other
jobs read that panel as computed from the raw table, so every filter on an
indicator reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import aggregates as agg
from panelkit.operators.history import release_winners
from panelkit.operators.ordering import number_rows
from panelkit.operators.sizing import broadcast_if_small
from panelkit.operators.panel import (
    OBSERVATION_COLUMNS,
    PANEL_COLUMNS,
    current_panel,
    key_is_null,
    name_contains,
    select_indicators,
    unusable_rows,
)
from panelkit.operators.panel import project_observations as project
from panelkit.operators.panel import search_indicators as search
from panelkit.operators.upsert import batch_changes, merge_batches
from panelkit.plans.common import load_panel
from panelkit.session import job_dir
from panelkit.sources.json_extract import read_json_extract, write_json_extract
from panelkit.sources.panel_table import read_panel_table, write_panel_table
from panelkit.sources.schemas import PANEL, SERIES_EXTRACT
from panelkit.sources.tables import read_table

DEFAULT_INDICATOR = "EN.POW.ACC.PC"
DEATH_RATE = "PO.MORT.CRD"


def scan_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw observation, unchanged, with the declared schema."""
    return read_table(spark, data_dir, "observations").select(*OBSERVATION_COLUMNS)


def ingest_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate the raw releases into ``<out>/panel`` and quarantine keyless rows.

    The panel table is partitioned by indicator_code and overwritten as a
    whole, so a rerun over the same input leaves the same rows. The result is
    read back from the written table.
    """
    out = job_dir(spark, "ingest_panel", out_dir)
    observations = read_table(spark, data_dir, "observations")
    write_panel_table(current_panel(observations), f"{out}/panel")
    unusable_rows(observations).write.mode("overwrite").parquet(f"{out}/quarantine")
    return read_panel_table(spark, f"{out}/panel")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that break a validation rule, with the first rule broken.

    Rules in order: null_key, unknown_indicator, unknown_economy, bad_value.
    The observations are never shuffled for the lookups: their distinct codes
    (a small aggregate) are anti-joined with the catalogues, and only the
    unknown codes, counted first and broadcast when few, are joined back.
    """
    observations = read_table(spark, data_dir, "observations")
    catalog = read_table(spark, data_dir, "indicator_catalog").select(F.col("indicator_code").alias("_code"))
    economies = (
        read_table(spark, data_dir, "countries").select(F.col("country_code").alias("_code"))
        .unionByName(read_table(spark, data_dir, "areas").select(F.col("area_code").alias("_code")))
    )

    def unknown(column: str, known: DataFrame, flag: str) -> DataFrame:
        codes = observations.where(F.col(column).isNotNull()).select(column).distinct()
        missing = codes.join(known, codes[column] == known["_code"], "left_anti")
        return broadcast_if_small(missing.select(column, F.lit(True).alias(flag)))

    flagged = (
        observations
        .join(unknown("indicator_code", catalog, "_unknown_indicator"), "indicator_code", "left")
        .join(unknown("country_code", economies, "_unknown_economy"), "country_code", "left")
    )
    value = F.col("value")
    reason = (
        F.when(key_is_null(), "null_key")
        .when(F.col("_unknown_indicator"), "unknown_indicator")
        .when(F.col("_unknown_economy"), "unknown_economy")
        .when(F.isnan(value) | (F.abs(value) == float("inf")), "bad_value")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*OBSERVATION_COLUMNS, "reason")
    )


def select_indicator(spark: SparkSession, data_dir: str, codes: Sequence[str] = (DEFAULT_INDICATOR,)) -> DataFrame:
    """Current rows of the listed indicators, matched by exact code."""
    return select_indicators(load_panel(spark, data_dir), codes)


def search_indicators(spark: SparkSession, data_dir: str, word: str = "poverty") -> DataFrame:
    """Indicators whose name contains ``word`` (any case), with their row counts."""
    return search(load_panel(spark, data_dir), word)


def project_observations(spark: SparkSession, data_dir: str, indicator: str = DEATH_RATE) -> DataFrame:
    """Economy, indicator and value of every current row of one indicator."""
    return project(select_indicators(load_panel(spark, data_dir), [indicator]))


def _indicator_rows(spark: SparkSession, data_dir: str, indicator: str) -> DataFrame:
    return select_indicators(load_panel(spark, data_dir), [indicator])


def sum_count_by_key(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Sum and count of one indicator's values per economy."""
    return agg.sum_count_by_key(_indicator_rows(spark, data_dir, indicator))


def mean_by_key(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Mean of one indicator's values per economy over the years present."""
    return agg.mean_by_key(_indicator_rows(spark, data_dir, indicator))


def column_stats(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """n, mean, sample variance and sd of the per-economy means of one indicator."""
    return agg.column_stats(agg.mean_by_key(_indicator_rows(spark, data_dir, indicator)))


def attach_entity_names(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Per-economy means with names joined back by code, never by position."""
    rows = _indicator_rows(spark, data_dir, indicator)
    names = rows.groupBy("country_code").agg(F.min("country_name").alias("country_name"))
    means = agg.mean_by_key(rows)
    return means.join(names, "country_code", "left").select("country_code", "country_name", "mean_value")


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct economy codes of the raw panel, each with one name."""
    return agg.distinct_entities(read_table(spark, data_dir, "observations"))


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy codes carrying more than one spelling of their name."""
    return agg.name_conflicts(read_table(spark, data_dir, "observations"))


def entity_counts(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Current rows, exact distinct economies and valued rows of one indicator."""
    return agg.entity_counts(_indicator_rows(spark, data_dir, indicator))


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator over the raw panel: exact rows, estimated distinct economies."""
    return agg.approx_entity_counts(read_table(spark, data_dir, "observations"))


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator: name, rows, economies, nulls, first and last year."""
    return agg.indicator_coverage(load_panel(spark, data_dir))


def series_rows(spark: SparkSession, data_dir: str, indicator: str) -> DataFrame:
    """One indicator's current rows, numbered by country name (nulls last), code, year."""
    rows = _indicator_rows(spark, data_dir, indicator).select(
        "country_code", F.col("country_name").alias("country"), "year", "value")
    return number_rows(rows, [F.asc_nulls_last("country"), F.asc("country_code"), F.asc("year")])


def extract_indicator_series(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """One indicator's current rows in name order; saved as ``<out>/<code>.json``."""
    out = job_dir(spark, "extract_indicator_series", out_dir)
    rows = series_rows(spark, data_dir, indicator)
    # number_rows leaves the partitions in global order, so the part files are in order too.
    write_json_extract(
        rows.select(
            F.col("country_code").alias("CountryCode"), F.col("country").alias("Country"),
            F.col("year").alias("Year"), F.col("value").alias("Value")),
        f"{out}/{indicator}.json",
    )
    return rows.select("position", "country_code", "country", "year", "value")


def extract_indicators_by_name(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               word: str = "poverty") -> DataFrame:
    """Current rows of every indicator whose own name contains ``word``; saved as JSON."""
    out = job_dir(spark, "extract_indicators_by_name", out_dir)
    rows = load_panel(spark, data_dir).where(name_contains(word)).select(
        "country_code", F.col("country_name").alias("country"), "indicator_code", "year", "value")
    rows = number_rows(rows, [F.asc_nulls_last("country"), F.asc("country_code"),
                              F.asc("indicator_code"), F.asc("year")])
    write_json_extract(
        rows.select(
            F.col("country_code").alias("CountryCode"), F.col("country").alias("Country"),
            F.col("indicator_code").alias("IndicatorCode"), F.col("year").alias("Year"),
            F.col("value").alias("Value")),
        f"{out}/extract.json",
    )
    return rows.select("position", "country_code", "country", "indicator_code", "year", "value")


def read_series_extract(spark: SparkSession, path: str) -> DataFrame:
    """An indicator extract (JSON Lines or one array per line) as typed rows."""
    return read_json_extract(spark, path, SERIES_EXTRACT).select(
        F.col("CountryCode").alias("country_code"), F.col("Country").alias("country"),
        F.col("Year").alias("year"), F.col("Value").alias("value"))


def death_rate_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       indicator: str = DEATH_RATE) -> DataFrame:
    """Economies ranked by mean crude death rate, lowest first, from the JSON extract."""
    out = job_dir(spark, "death_rate_ranking", out_dir)
    extract_indicator_series(spark, data_dir, out_dir=out, indicator=indicator)
    return rank_extract_by_mean(spark, f"{out}/{indicator}.json")


def rank_extract_by_mean(spark: SparkSession, extract_path: str) -> DataFrame:
    """Economies of a one-indicator JSON extract ranked by the mean of their
    non-null values, lowest first, ties by code."""
    means = agg.mean_by_key(read_series_extract(spark, extract_path))
    ranked = number_rows(means, [F.asc("mean_value"), F.asc("country_code")])
    return ranked.select("position", "country_code", "mean_value")


def panel_release_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        releases: Sequence[str] | None = None) -> DataFrame:
    """Merge the releases into ``<out>/panel`` in release order.

    Returns per release how many keys it inserted, revised or left unchanged; the table then equals
    ``ingest_panel``'s output.

    Each release's winning rows are written once, to ``<out>/releases/release_tag=<tag>``; the counts and the panel
    come from these folders. When new releases arrive, name them in ``releases``: only their rows are read from the
    observations, and the folders of earlier ones stay as they are.
    """
    out = job_dir(spark, "panel_release_merge", out_dir)
    observations = read_table(spark, data_dir, "observations")
    if releases is not None:
        observations = observations.where(F.col("release_tag").isin(list(releases)))
    winners = release_winners(observations).select(*PANEL_COLUMNS).hint("rebalance", "release_tag")
    replaced = "static" if releases is None else "dynamic"  # all folders, or those of the named releases
    winners.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("release_tag").parquet(f"{out}/releases")
    merged = spark.read.schema(PANEL).parquet(f"{out}/releases")
    merge_batches(merged, f"{out}/panel")
    return batch_changes(merged, "release_tag")
