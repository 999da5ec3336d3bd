"""Tiering economies by an indicator's long-run mean.

Pipeline per indicator: the economies' means over the years present, their
mean and sample standard deviation across economies, a scaled value (z-score,
the mean-ratio shift, or none), and the reproducible k-means of
``panelkit.operators.kmeans`` on that value. All indicators are processed in
the same jobs: statistics and centres are per-indicator groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelkit.functions.stats import mean_ratio_shift, zscore
from panelkit.operators.aggregates import economy_means
from panelkit.operators.kmeans import KMeansResult, lloyd
from panelkit.session import ensure_checkpoint_dir

# Per-indicator statistics are collected (one row per indicator) and sent back
# as a broadcast table only up to this many indicators; above it they are
# joined by key like any other table.
BROADCAST_STATS_ROWS = 200_000

_STATS_SCHEMA = StructType([
    StructField("indicator_code", StringType(), False),
    StructField("_n", LongType(), False),
    StructField("_m", DoubleType(), True),
    StructField("_s", DoubleType(), True),
    StructField("_lo", DoubleType(), True),
    StructField("_hi", DoubleType(), True),
])


def indicator_stats(means: DataFrame) -> DataFrame:
    """n, mean, sample sd and extremes of the economies' means, one row per indicator."""
    return means.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("mean_value").alias("_m"),
        F.stddev_samp("mean_value").alias("_s"),
        F.min("mean_value").alias("_lo"),
        F.max("mean_value").alias("_hi"),
    )


def _scaled(means: DataFrame) -> tuple[DataFrame, list]:
    spark = means.sparkSession
    stats_rows = indicator_stats(means).collect()
    stats = spark.createDataFrame([tuple(r) for r in stats_rows], _STATS_SCHEMA)
    if len(stats_rows) <= BROADCAST_STATS_ROWS:
        stats = F.broadcast(stats)
    m, s = F.col("_m"), F.col("_s")
    scaled = (
        means.join(stats, "indicator_code")
        .withColumn("scaled_value", zscore(F.col("mean_value"), m, s))
        .withColumn("shifted_value", mean_ratio_shift(F.col("mean_value"), m, s))
        .drop("_n", "_m", "_s", "_lo", "_hi")
    )
    return scaled, stats_rows


def scaled_means(means: DataFrame) -> DataFrame:
    """Add ``scaled_value`` (z-score) and ``shifted_value`` (x - m/s) per indicator.

    Statistics are taken within each indicator over the rows of ``means``.
    """
    return _scaled(means)[0]


def _measure_of(measure: str, m: float | None, s: float | None):
    """The driver-side twin of the scaling expressions, for one indicator."""
    spread = s is not None and s > 0
    if measure == "scaled_value":
        return lambda x: (x - m) / s if spread else 0.0
    if measure == "shifted_value":
        return lambda x: x - (m / s if spread else 0.0)
    return lambda x: x


def spread_start_from_stats(stats_rows: list, measure: str, k: int) -> dict:
    """The spread start per indicator from its collected extremes.

    Scaling is monotone, so the measure's extremes are the scaled extremes of
    the means, computed with the same double arithmetic as in Spark.
    """
    start = {}
    for r in stats_rows:
        f = _measure_of(measure, r["_m"], r["_s"])
        lo, hi = f(r["_lo"]), f(r["_hi"])
        start[(r["indicator_code"],)] = [[lo + (hi - lo) * (2 * j + 1) / (2 * k)] for j in range(k)]
    return start


def tier(rows: DataFrame, measure: str, k: int = 3, group_cols: Sequence[str] = ("indicator_code",),
         mode: str = "reproducible", start: dict | None = None) -> tuple[DataFrame, KMeansResult]:
    """Cluster ``rows`` on the one-dimensional ``measure`` per group; add ``cluster``.

    Every column of ``rows`` is carried through the k-means checkpoint, so the
    labelled result never recomputes the panel.
    """
    group_cols = list(group_cols)
    carry = [c for c in rows.columns if c not in group_cols]
    points = rows.withColumn("features", F.array(F.col(measure)))
    result = lloyd(points, group_cols, dim=1, k=k, mode=mode, carry=carry, start=start)
    return result.labelled.drop("features"), result


def tier_means(panel: DataFrame, k: int = 3, measure: str = "scaled_value",
               mode: str = "reproducible") -> tuple[DataFrame, KMeansResult]:
    """Means, scaled values and tiers of every indicator present in ``panel``.

    The per-economy means are checkpointed once: the statistics and the
    k-means points then read them instead of curating the panel twice.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    means = economy_means(panel).checkpoint(eager=True)
    scaled, stats_rows = _scaled(means)
    return tier(scaled, measure, k=k, mode=mode, start=spread_start_from_stats(stats_rows, measure, k))


def tier_means_by_k(panel: DataFrame, ks: Sequence[int], measure: str = "scaled_value") -> DataFrame:
    """The tiers of ``tier_means`` for several numbers of tiers, told apart by the column ``k``.

    Each (indicator, k) is a group of its own in one k-means, so that all of them share its rounds.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    means = economy_means(panel).checkpoint(eager=True)
    scaled, stats_rows = _scaled(means)
    start = {(*group, k): centres for k in ks for group, centres in spread_start_from_stats(stats_rows, measure, k).items()}
    for_each_k = scaled.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
    return tier(for_each_k, measure, max(ks), ["indicator_code", "k"], start=start)[0]
