"""Further panel analyses: trend slopes per economy, release revisions, and
consistency of sub-national areas with their country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.panel import latest_per_key, select_indicators, usable_rows
from panelkit.operators.series import reported
from panelkit.plans.common import load_panel
from panelkit.sources.tables import read_table

DEFAULT_INDICATOR = "EN.POW.ACC.PC"


def indicator_trend_by_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator and economy: valued years, their span, mean and the
    least-squares slope of value on year (null with fewer than two years).

    One grouped aggregation with partial aggregation; ranks economies by how
    fast an indicator moves.
    """
    valued = load_panel(spark, data_dir).where(F.col("value").isNotNull())
    return valued.groupBy("indicator_code", "country_code").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("value").alias("mean_value"),
        F.regr_slope(F.col("value"), F.col("year").cast("double")).alias("slope"),
    )


def release_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator and release: keys delivered, keys revised against the
    previous release carrying them, and the mean absolute revision.

    Releases are first reduced to one winning row per key (partial
    aggregation); the comparison with the previous release is a window per
    key, whose partitions hold at most one row per release.
    """
    rows = usable_rows(read_table(spark, data_dir, "observations"))
    per_release = latest_per_key(
        rows, key=["country_code", "indicator_code", "year", "release_tag"],
        order=["loaded_at", "value", "country_name", "indicator_name"])
    key = Window.partitionBy("country_code", "indicator_code", "year").orderBy("release_tag")
    before = F.lag("value").over(key)
    had_key = F.lag("release_tag").over(key).isNotNull()
    marked = per_release.select(
        "indicator_code", "release_tag",
        (had_key & ~F.col("value").eqNullSafe(before)).alias("_revised"),
        F.when(had_key, F.abs(F.col("value") - before)).alias("_change"),
    )
    return marked.groupBy("indicator_code", "release_tag").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if("_revised").alias("n_revised"),
        F.avg(F.when(F.col("_revised"), F.col("_change"))).alias("mean_abs_revision"),
    )


def area_rollup_check(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Per country: its own long-run mean of ``indicator`` against the mean of
    its sub-national areas' means, and the gap between them.

    Only countries with both a mean of their own and at least one area mean
    appear. The areas table grows with the data, so it is joined by key.
    """
    rows = select_indicators(load_panel(spark, data_dir), [indicator]).where(F.col("value").isNotNull())
    means = rows.groupBy("country_code").agg(F.avg("value").alias("mean_value"))
    areas = read_table(spark, data_dir, "areas").select(
        F.col("area_code"), F.col("country_code").alias("parent_code"))
    area_means = (
        means.join(areas, means.country_code == areas.area_code)
        .groupBy("parent_code")
        .agg(F.count(F.lit(1)).alias("n_areas"), F.avg("mean_value").alias("areas_mean"))
    )
    joined = means.join(area_means, means.country_code == area_means.parent_code)
    return joined.select(
        "country_code", "n_areas", F.col("mean_value").alias("country_mean"), "areas_mean",
        (F.col("areas_mean") - F.col("mean_value")).alias("gap"),
    )


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator and economy: the most recent year with a value, and that value.

    ``max_by`` inside one grouped aggregation; no window over the panel.
    """
    valued = load_panel(spark, data_dir).where(F.col("value").isNotNull())
    return valued.groupBy("indicator_code", "country_code").agg(
        F.max("year").alias("latest_year"),
        F.max_by("value", "year").alias("latest_value"),
    )


def tier_transitions(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR,
                     split_year: int = 2012, k: int = 3) -> DataFrame:
    """Economies' flagship tiers before ``split_year`` and from it on, side by side.

    Each period is tiered on its own (means, z-scores and the reproducible
    k-means within the period); both periods run in the same k-means jobs as
    two groups. Economies present in both periods are listed, with
    ``changed`` true when their tier differs.
    """
    from panelkit.operators.tiers import scaled_means, tier

    rows = select_indicators(load_panel(spark, data_dir), [indicator]).where(F.col("value").isNotNull())
    period = F.when(F.col("year") < split_year, "before").otherwise("after")
    means = (
        rows.withColumn("period", period)
        .groupBy("period", "country_code")
        .agg(F.avg("value").alias("mean_value"))
        .withColumnRenamed("period", "indicator_code")
    )
    tiers, _ = tier(scaled_means(means), "scaled_value", k=k)
    before = tiers.where(F.col("indicator_code") == "before").select(
        "country_code", F.col("cluster").alias("tier_before"))
    after = tiers.where(F.col("indicator_code") == "after").select(
        "country_code", F.col("cluster").alias("tier_after"))
    return before.join(after, "country_code").withColumn(
        "changed", F.col("tier_before") != F.col("tier_after"))


def peer_group_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator's yearly mean and median over the countries of each region, each income level, and all countries.

    Only countries themselves count, never aggregates or sub-national areas. A country without a region or income
    level belongs to no group of that kind. n_members counts the group's countries, n_countries those that report.
    """
    kinds = F.array(*[F.struct(F.lit(kind).alias("group_kind"), name.alias("group_name"))
                      for kind, name in (("all", F.lit("all")), ("region", F.col("region")), ("income_group", F.col("income_group")))])
    members = (
        read_table(spark, data_dir, "countries").where(~F.col("is_aggregate"))
        .select("country_code", F.explode(kinds).alias("_group")).select("country_code", "_group.*").where("group_name is not null"))
    group = ["group_kind", "group_name"]
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("n_members"))
    values = reported(load_panel(spark, data_dir)).select("country_code", "indicator_code", "year", "value")
    # A group has at most one value per country and year, so its median is taken exactly.
    found = values.join(members, "country_code").groupBy("indicator_code", "year", *group).agg(
        F.count("value").alias("n_countries"), F.avg("value").alias("mean_value"), F.median("value").alias("median_value"))
    return found.join(sizes, group).select("indicator_code", "year", *group, "n_members", "n_countries", "mean_value", "median_value")
