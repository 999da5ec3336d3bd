"""Tier reports: economies grouped into k tiers by an indicator's long-run mean.

The flagship ``cluster_report`` answers "which economies are in the low, middle
and high tier of this indicator?". It averages each economy's current values
over the years present, z-scores those means across economies, runs the
reproducible k-means on the z-scores and writes a named ';' report. The other
jobs here are variants (shifted or raw measure, four tiers, all indicators,
sovereign countries only) and views of the same tiers (summary, tightness,
preview, scatter points, map layers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.stats import zscore
from panelkit.operators.aggregates import economy_means
from panelkit.operators.kmeans import KMeansResult, lloyd, mllib_start
from panelkit.operators.panel import select_indicators
from panelkit.operators.silhouette import silhouettes
from panelkit.operators.sizing import BROADCAST_MAX_ROWS
from panelkit.operators.tiers import scaled_means, tier, tier_means, tier_means_by_k
from panelkit.plans.common import load_panel
from panelkit.session import ensure_checkpoint_dir, job_dir
from panelkit.sources.reports import read_cluster_report, write_centres_line, write_cluster_report
from panelkit.sources.tables import read_table

DEFAULT_INDICATOR = "EN.POW.ACC.PC"
DEFAULT_FEATURES = ("EN.POW.ACC.PC", "EN.FUEL.CLN.PC")


def flagship_tiers(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR, k: int = 3,
                   measure: str = "scaled_value"):
    """Tiers of one indicator: code, name, mean, scaled and shifted values, cluster."""
    panel = select_indicators(load_panel(spark, data_dir), [indicator])
    return tier_means(panel, k=k, measure=measure)


def cluster_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   indicator: str = DEFAULT_INDICATOR, k: int = 3,
                   measure_name: str = "AvgElectricity") -> DataFrame:
    """Economies in k tiers by the z-score of their mean; writes the named report."""
    out = job_dir(spark, "cluster_report", out_dir)
    tiers, _ = flagship_tiers(spark, data_dir, indicator, k)
    write_cluster_report(tiers, f"{out}/report", "mean_value", measure_name)
    return tiers.select("country_code", "country_name", "mean_value", "scaled_value", "cluster")


def cluster_report_from_extract(spark: SparkSession, extract_path: str, out_dir: str | None = None,
                                k: int = 3, measure_name: str = "AvgElectricity") -> DataFrame:
    """The flagship tiers computed from a one-indicator JSON extract instead of the panel.

    The extract's rows (CountryCode, Country, Year, Value) are the indicator's
    current rows, so the result equals ``cluster_report`` for that indicator.
    """
    from panelkit.plans.panel import read_series_extract

    out = job_dir(spark, "cluster_report_from_extract", out_dir)
    rows = read_series_extract(spark, extract_path).select(
        F.lit("extract").alias("indicator_code"), "country_code",
        F.col("country").alias("country_name"), "value")
    tiers, _ = tier_means(rows, k=k)
    write_cluster_report(tiers, f"{out}/report", "mean_value", measure_name)
    return tiers.select("country_code", "country_name", "mean_value", "scaled_value", "cluster")


def cluster_report_shifted(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           indicator: str = DEFAULT_INDICATOR, k: int = 3,
                           measure_name: str = "AvgElectricity") -> DataFrame:
    """Tiers on the mean shifted down by mean / sd, the form of earlier tier reports."""
    out = job_dir(spark, "cluster_report_shifted", out_dir)
    tiers, _ = flagship_tiers(spark, data_dir, indicator, k, measure="shifted_value")
    write_cluster_report(tiers, f"{out}/report", "shifted_value", measure_name)
    return tiers.select("country_code", "country_name", "shifted_value", "cluster")


def _with_cluster_means(tiers: DataFrame, value: str, result: KMeansResult,
                        group_cols: Sequence[str] = ("indicator_code",)) -> DataFrame:
    """Add ``center``: the mean of ``value`` over the rows of each row's cluster.

    The per-cluster table has at most one row per fitted centre, a count known
    from the k-means result; it is broadcast when that count is small.
    """
    keys = [*group_cols, "cluster"]
    centres = tiers.groupBy(*keys).agg(F.avg(value).alias("center"))
    n_centres = sum(len(cs) for cs in result.centres.values())
    return tiers.join(F.broadcast(centres) if n_centres <= BROADCAST_MAX_ROWS else centres, keys)


def cluster_report_raw_k4(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          indicator: str = DEFAULT_INDICATOR, k: int = 4,
                          measure_name: str = "AvgElectricity") -> DataFrame:
    """Four tiers on the unscaled means, each row with its tier's centre.

    Side outputs: the ';' report and a one-line centres file (clusters 0 to
    k-1; an empty cluster keeps its last k-means centre).
    """
    out = job_dir(spark, "cluster_report_raw_k4", out_dir)
    tiers, result = flagship_tiers(spark, data_dir, indicator, k, measure="mean_value")
    rows = _with_cluster_means(tiers, "mean_value", result)
    write_cluster_report(rows, f"{out}/report", "mean_value", measure_name)
    fitted = next(iter(result.centres.values()), [])
    observed = {r["cluster"]: r["center"] for r in rows.select("cluster", "center").distinct().collect()}
    write_centres_line(spark, [observed.get(j, c[0]) for j, c in enumerate(fitted)], f"{out}/centres")
    return rows.select("country_code", "country_name", "mean_value", "cluster", "center")


def cluster_all_indicators(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The flagship tiers of every indicator, computed together (one k-means per indicator)."""
    tiers, _ = tier_means(load_panel(spark, data_dir), k=k)
    return tiers.select("indicator_code", "country_code", "mean_value", "scaled_value", "cluster")


def tier_count_choice(spark: SparkSession, data_dir: str, ks: Sequence[int] = range(2, 9)) -> DataFrame:
    """Silhouette of every indicator's tiers for each number of tiers k, the best k marked.

    The tiers are those of ``cluster_all_indicators``, for all k in one k-means. Silhouettes that agree in six
    decimals tie, and the least k wins.
    """
    tiers = tier_means_by_k(load_panel(spark, data_dir), sorted(set(ks)))
    judged = silhouettes(tiers, "scaled_value", ["indicator_code", "k"])
    order = Window.partitionBy("indicator_code").orderBy(F.desc_nulls_last(F.round("silhouette", 6)), "k")
    best = (F.row_number().over(order) == 1) & F.col("silhouette").isNotNull()
    return judged.select("indicator_code", "k", "n_tiers", "silhouette", best.alias("best"))


def cluster_tier_summary(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                         k: int = 3) -> DataFrame:
    """Per tier: economies, least, greatest and average mean."""
    tiers, _ = flagship_tiers(spark, data_dir, indicator, k)
    return tiers.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_economies"),
        F.min("mean_value").alias("min_mean"),
        F.max("mean_value").alias("max_mean"),
        F.avg("mean_value").alias("avg_mean"),
    )


def cluster_wcss(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR, k: int = 3) -> DataFrame:
    """Within-cluster sum of squares per tier, in the indicator's own units.

    Computed as n * population variance, which Spark accumulates with a
    numerically stable merge.
    """
    tiers, _ = flagship_tiers(spark, data_dir, indicator, k)
    return tiers.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_economies"),
        (F.var_pop("mean_value") * F.count(F.lit(1))).alias("wcss"),
    )


def _country_tiers(spark: SparkSession, data_dir: str, indicator: str, k: int) -> DataFrame:
    countries = read_table(spark, data_dir, "countries").where(F.col("is_aggregate") == F.lit(False))
    panel = select_indicators(load_panel(spark, data_dir), [indicator])
    panel = panel.join(countries.select("country_code"), "country_code", "left_semi")
    tiers, _ = tier_means(panel, k=k)
    named = tiers.join(countries.select("country_code", "short_name", "region", "income_group"), "country_code")
    return named.select("country_code", "short_name", "region", "income_group",
                        "mean_value", "scaled_value", "cluster")


def country_tiers(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR, k: int = 3) -> DataFrame:
    """Flagship tiers over sovereign countries only; aggregates and areas never count."""
    return _country_tiers(spark, data_dir, indicator, k)


def region_tier_profile(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                        k: int = 3) -> DataFrame:
    """How many sovereign countries of each region and income group fall in
    each tier of ``country_tiers``, with their average mean."""
    tiers = _country_tiers(spark, data_dir, indicator, k)
    return tiers.groupBy("region", "income_group", "cluster").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.avg("mean_value").alias("avg_mean"),
    )


def standardize(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Each economy's mean and its z-score against all economies' means."""
    means = scaled_means(economy_means(select_indicators(load_panel(spark, data_dir), [indicator])))
    return means.select("country_code", "mean_value", F.col("scaled_value").alias("z"))


def shift_by_mean_ratio(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Each economy's mean shifted down by mean / sd of all economies' means."""
    means = scaled_means(economy_means(select_indicators(load_panel(spark, data_dir), [indicator])))
    return means.select("country_code", "mean_value", F.col("shifted_value").alias("shifted"))


def kmeans_assign(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR, k: int = 3,
                  init: str = "spread", seed: int = 1) -> DataFrame:
    """Converged k-means on the z-scores, tiers numbered by ascending centre.

    ``init='spread'`` starts from evenly spread centres; ``init='mllib'`` takes
    the start from MLlib's k-means (k-means|| with ``seed``). Either way the
    rounds continue to a fixed point, re-seeding empty clusters.
    """
    means = scaled_means(economy_means(select_indicators(load_panel(spark, data_dir), [indicator])))
    points = means.select("indicator_code", "country_code", F.col("scaled_value").alias("z"))
    start = None
    if init == "mllib":
        ensure_checkpoint_dir(spark)
        points = points.checkpoint(eager=True)
        start = {(indicator,): mllib_start(points.select(F.array("z").alias("features")), 1, k, seed)}
    elif init != "spread":
        raise ValueError("init must be 'spread' or 'mllib'")
    tiers, result = tier(points, "z", k=k, mode="converged", start=start)
    rows = _with_cluster_means(tiers, "z", result)
    return rows.select("country_code", "z", "cluster", "center")


def assembled_features(panel: DataFrame, codes: Sequence[str]) -> DataFrame:
    """One row per economy with a mean for every code: ``features`` in list order."""
    codes = list(codes)
    means = economy_means(select_indicators(panel, codes))
    slots = [F.max(F.when(F.col("indicator_code") == c, F.col("mean_value"))).alias(f"_f{i}")
             for i, c in enumerate(codes)]
    features = F.array(*[F.col(f"_f{i}") for i in range(len(codes))])
    return (
        means.groupBy("country_code").agg(*slots)
        .select("country_code", features.alias("features"))
        .where(F.forall("features", lambda x: x.isNotNull()))
    )


def assemble_features(spark: SparkSession, data_dir: str, codes: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Per-economy indicator means as one feature array, economies missing a code left out."""
    return assembled_features(load_panel(spark, data_dir), codes).select("country_code", "features")


def kmeans_reproducible(spark: SparkSession, data_dir: str, codes: Sequence[str] = DEFAULT_FEATURES,
                        k: int = 3) -> DataFrame:
    """Reproducible k-means on several standardised indicator means."""
    rows = assembled_features(load_panel(spark, data_dir), codes)
    d = len(codes)
    stats = rows.agg(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(d)],
                     *[F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in range(d)]).first()
    scaled = rows.select("country_code", F.array(*[
        zscore(F.col("features")[i], F.lit(stats[f"m{i}"]), F.lit(stats[f"s{i}"])) for i in range(d)
    ]).alias("features"))
    result = lloyd(scaled, [], dim=d, k=k, carry=["country_code"])
    return result.labelled.select("country_code", "cluster")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n rows of the flagship report by country_code, numbered from 1."""
    tiers, _ = flagship_tiers(spark, data_dir)
    first = tiers.orderBy("country_code").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("country_code")).alias("position"),
        "country_code", "mean_value", "cluster",
    )


def cluster_scatter_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points: x is the economy's scaled mean, y its tier."""
    tiers, _ = flagship_tiers(spark, data_dir)
    return tiers.select("country_code", F.col("scaled_value").alias("x"), F.col("cluster").alias("y"))


def cluster_map_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two choropleth layers per economy from the written four-tier report."""
    out = job_dir(spark, "cluster_map_layers", out_dir)
    cluster_report_raw_k4(spark, data_dir, out_dir=f"{out}/raw_k4")
    report = read_cluster_report(spark, f"{out}/raw_k4/report")
    layers = report.select(
        F.col("country_code").alias("location"),
        F.col("country_name").alias("label"),
        F.col("measure").alias("value"),
        F.col("cluster").cast("double").alias("cluster"),
    ).unpivot(["location", "label"], ["value", "cluster"], "layer", "z")
    return layers


def scan_cluster_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the shifted report, then read it back by position."""
    out = job_dir(spark, "scan_cluster_report", out_dir)
    cluster_report_shifted(spark, data_dir, out_dir=f"{out}/shifted")
    return read_cluster_report(spark, f"{out}/shifted/report")
