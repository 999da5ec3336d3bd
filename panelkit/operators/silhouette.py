"""How well tiers of a one-dimensional measure are set apart, without comparing pairs of points.

A tier of nearest-centre clustering is an interval. All points of another tier thus lie on one side, and the mean
distance to them is the distance to their mean. Distances within a tier come from running sums in value order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def silhouettes(tiers: DataFrame, value: str, group_cols: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """(group columns, n_tiers, silhouette): the mean of (b - a) / max(a, b) over a group's points.

    a is a point's mean distance to the others of its tier, b the least mean distance to another tier. A point alone
    in its tier counts 0. One tier only gives null.
    """
    group_cols = list(group_cols)
    x = F.col(value)
    per_tier = tiers.groupBy(*group_cols, cluster).agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"))
    per_group = per_tier.groupBy(*group_cols).agg(F.collect_list(F.struct(F.col(cluster).alias("tier"), "n", "mean")).alias("_tiers"))
    in_order = Window.partitionBy(*group_cols, cluster).orderBy(value)
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.element_at(F.filter("_tiers", lambda t: t["tier"] == F.col(cluster)), 1)
    # Sums of the distances to the tier's mean, which add up to nothing: small numbers lose less.
    points = (tiers.select(*group_cols, cluster, value).join(per_group, group_cols)
              .withColumn("_n", own["n"]).withColumn("_x", x - own["mean"])
              .withColumn("_rank", F.row_number().over(in_order)).withColumn("_sum", F.sum("_x").over(upto)))
    within = F.greatest(F.col("_x") * (2 * F.col("_rank") - F.col("_n")) - 2 * F.col("_sum"), F.lit(0.0))
    others = F.filter("_tiers", lambda t: t["tier"] != F.col(cluster))
    points = (points.withColumn("_a", within / F.nullif(F.col("_n") - 1, F.lit(0)))
              .withColumn("_b", F.array_min(F.transform(others, lambda t: F.abs(x - t["mean"])))))
    a, b = F.col("_a"), F.col("_b")
    one = F.when(a.isNull() | (F.greatest(a, b) == 0), 0.0).otherwise((b - a) / F.greatest(a, b))
    n_tiers = F.max(F.size("_tiers"))
    return points.groupBy(*group_cols).agg(n_tiers.alias("n_tiers"), F.when(n_tiers > 1, F.avg(one)).alias("silhouette"))
