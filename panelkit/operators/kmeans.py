"""Grouped Lloyd k-means on DataFrames.

Points are rows of ``group columns + features`` (an ``array<double>``); each
group (for example each indicator) is clustered on its own. One Spark job runs
per round: every point is labelled with its nearest centre inside the JVM
(``transform`` + ``array_min`` over ``(distance, j)`` structs, so ties go to the
lower j), and ``groupBy(group, cluster).avg`` moves the centres with partial
aggregation. Only the k centres of each group travel to the driver, as in
MLlib's k-means; the points are checkpointed once to the shared checkpoint
folder so twenty rounds do not re-read the source and a lost executor costs
one partition, not the lineage. Where many groups are clustered together, each
task labels whole batches of points with NumPy instead and hands on its counts
and sums per centre.

Two modes:

* ``reproducible``: centre j starts at ``lo + (hi - lo)(2j + 1) / (2k)`` per
  feature; an empty cluster keeps its centre; stop when no assignment changes
  or after ``max_rounds`` rounds, then assign once more. The result depends
  neither on row order nor on partitioning.
* ``converged``: the same start, but an empty cluster is re-seeded at the point
  farthest from its centre, rounds continue until no assignment changes, and
  clusters are renumbered by ascending centre with empty ones dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from panelkit.session import ensure_checkpoint_dir

# Centre tables up to this many rows are broadcast to every task; the size is
# known exactly on the driver (k rows per group). Larger ones are joined by key.
BROADCAST_CENTRE_ROWS = 200_000
# Up to this many groups the centres are passed as a literal map in the plan.
LITERAL_GROUPS = 8


def squared_distance(features: Column, centre: Column) -> Column:
    """Squared Euclidean distance between two equally long arrays."""
    return F.aggregate(
        F.zip_with(features, centre, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def nearest_centre(features: Column, centres: Column) -> Column:
    """Struct (d, j) of the nearest centre; ties go to the lower j."""
    return F.array_min(
        F.transform(centres, lambda c, j: F.struct(squared_distance(features, c).alias("d"), j.alias("j")))
    )


@dataclass
class KMeansResult:
    """Labelled points, final centres per group and the number of rounds run."""
    labelled: DataFrame          # group columns, features, cluster
    centres: dict                # group key tuple -> list of k centres (lists of floats)
    rounds: int


def _group_key(row, group_cols: Sequence[str]) -> tuple:
    return tuple(row[c] for c in group_cols)


_CENTRES_TYPE = "array<array<double>>"


def _centres_literal(centres: list) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])


def _with_centres(points: DataFrame, group_cols: Sequence[str], current: dict,
                  previous: dict | None) -> DataFrame:
    """Attach ``_centres`` (and ``_previous``) of each point's group.

    Up to ``LITERAL_GROUPS`` groups the centres travel inside the plan as a
    literal map keyed by the group, with no join at all; beyond that they are
    a table joined by group key, broadcast when its row count (known exactly
    on the driver) is small.
    """
    group_cols = list(group_cols)
    if not current:
        none = F.lit(None).cast(_CENTRES_TYPE)
        return points.where(F.lit(False)).select("*", none.alias("_centres"), none.alias("_previous"))
    if len(group_cols) == 1 and len(current) <= LITERAL_GROUPS:
        key = F.col(group_cols[0])

        def lookup(centres_by_group: dict) -> Column:
            pairs = [x for g, cs in centres_by_group.items() for x in (F.lit(g[0]), _centres_literal(cs))]
            return F.create_map(*pairs)[key]

        before = lookup(previous) if previous is not None else F.lit(None).cast(_CENTRES_TYPE)
        return points.where(key.isin([g[0] for g in current])).select(
            "*", lookup(current).alias("_centres"), before.alias("_previous"))
    spark = points.sparkSession
    schema = StructType([points.schema[c] for c in group_cols] + [
        StructField("_centres", ArrayType(ArrayType(DoubleType())), False),
        StructField("_previous", ArrayType(ArrayType(DoubleType())), True),
    ])
    rows = [
        (*key, [list(map(float, c)) for c in centres],
         None if previous is None else [list(map(float, c)) for c in previous[key]])
        for key, centres in current.items()
    ]
    frame = spark.createDataFrame(rows, schema)
    n_rows = len(rows) * max((len(c) for c in current.values()), default=0)
    frame = F.broadcast(frame) if n_rows <= BROADCAST_CENTRE_ROWS else frame
    return points.join(frame, group_cols)


def _numbered(points: DataFrame, group_cols: Sequence[str], groups: Sequence[tuple]) -> DataFrame:
    """(group, features) of the points, the group as its place in ``groups``."""
    schema = StructType([points.schema[c] for c in group_cols] + [StructField("group", IntegerType(), False)])
    numbers = points.sparkSession.createDataFrame([(*key, i) for i, key in enumerate(groups)], schema)
    return points.join(F.broadcast(numbers), list(group_cols)).select("group", "features")


def _nearest(features: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """``nearest_centre`` of many points (rows), each with its own centres; NaN is the greatest distance, as in Spark."""
    nearest = np.zeros(len(features), np.int64)
    least = ((features - centres[:, 0]) ** 2).sum(axis=1)
    for j in range(1, centres.shape[1]):
        distance = ((features - centres[:, j]) ** 2).sum(axis=1)
        nearer = (distance < least) | (np.isnan(least) & ~np.isnan(distance))
        nearest[nearer], least[nearer] = j, distance[nearer]
    return nearest


def _moved(numbered: DataFrame, group_cols: Sequence[str], dim: int, k: int, active: set, current: dict, previous: dict | None) -> list[dict]:
    """Changes and new centre of every cluster of the ``active`` groups that holds a point."""
    groups = list(current)
    missing = [[math.nan] * dim]  # groups may have fewer than k centres
    centres, before = (None if cs is None else np.array([cs[g] + missing * (k - len(cs[g])) for g in groups], float) for cs in (current, previous))
    is_active = np.array([g in active for g in groups])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((dim + 2, len(groups) * k))  # points, changes, sum of each feature
        for batch in batches:
            group = batch["group"].to_numpy()
            features = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            moving = is_active[group]
            group, features = group[moving], features[moving]
            cluster = _nearest(features, centres[group])
            changed = np.ones(len(group)) if before is None else cluster != _nearest(features, before[group])
            for total, weights in zip(totals, (None, changed, *features.T)):
                total += np.bincount(group * k + cluster, weights, len(total))
        held = np.flatnonzero(totals[0])
        columns = [held, *totals[:2, held].astype(np.int64), *totals[2:, held]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["centre", "points", "changes", *sums])

    sums = [f"c{i}" for i in range(dim)]
    schema = ", ".join(["centre long, points long, changes long", *(f"{c} double" for c in sums)])
    moved = numbered.mapInArrow(tally, schema).groupBy("centre").agg(
        F.sum("changes").alias("_changes"), *[(F.sum(c) / F.sum("points")).alias(c) for c in sums]).collect()
    return [dict(zip(group_cols, groups[row.centre // k])) | {"cluster": row.centre % k} | row.asDict() for row in moved]


def spread_start(points: DataFrame, group_cols: Sequence[str], dim: int, k: int) -> dict:
    """Centre j at lo + (hi - lo)(2j + 1) / (2k) in every feature, per group."""
    extremes = points.groupBy(*group_cols).agg(
        *[F.min(F.col("features")[i]).alias(f"lo{i}") for i in range(dim)],
        *[F.max(F.col("features")[i]).alias(f"hi{i}") for i in range(dim)],
    ).collect()
    start = {}
    for row in extremes:
        lo = [row[f"lo{i}"] for i in range(dim)]
        hi = [row[f"hi{i}"] for i in range(dim)]
        start[_group_key(row, group_cols)] = [
            [lo[i] + (hi[i] - lo[i]) * (2 * j + 1) / (2 * k) for i in range(dim)] for j in range(k)
        ]
    return start


def lloyd(points: DataFrame, group_cols: Sequence[str], dim: int, k: int = 3,
          mode: str = "reproducible", max_rounds: int = 20,
          carry: Sequence[str] = (), start: dict | None = None) -> KMeansResult:
    """Cluster ``points`` (group columns + ``features: array<double>``) per group.

    ``carry`` names extra columns (such as the economy code) kept on every
    labelled point. ``start`` maps group keys to k starting centres and
    replaces the spread start.
    """
    if mode not in ("reproducible", "converged"):
        raise ValueError("mode must be 'reproducible' or 'converged'")
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    group_cols = list(group_cols)
    if not group_cols:
        points = points.withColumn("_group", F.lit(0))
        group_cols = ["_group"]
    ensure_checkpoint_dir(spark)
    carry = list(carry)
    points = (points.select(*group_cols, *carry, "features")
              .where(F.col("features").isNotNull()).checkpoint(eager=True))
    current = {key: [list(c) for c in cs] for key, cs in start.items()} if start \
        else spread_start(points, group_cols, dim, k)
    in_batches = mode == "reproducible" and LITERAL_GROUPS < len(current) <= BROADCAST_CENTRE_ROWS // k
    # Rounds read the points from memory; the checkpoint files stay the
    # reliable copy (and what the lazy result reads once this is released).
    kept = (_numbered(points, group_cols, list(current)) if in_batches else points).persist(StorageLevel.MEMORY_AND_DISK)
    previous = None
    rounds = 0
    limit = max_rounds if mode == "reproducible" else math.inf  # on to the fixed point
    # Groups whose assignment stopped changing are at a fixed point: their
    # centres are final, and later rounds attach centres to (and so read)
    # only the points of groups still moving.
    active = set(current)
    while active and rounds < limit:
        rounds += 1
        if in_batches:
            moved = _moved(kept, group_cols, dim, k, active, current, previous)
        else:
            labelled = _with_centres(kept, group_cols, {g: current[g] for g in active},
                                     None if previous is None else {g: previous[g] for g in active}).select(
                *group_cols, "features",
                nearest_centre(F.col("features"), F.col("_centres")).alias("_near"),
                F.when(F.col("_previous").isNotNull(),
                       nearest_centre(F.col("features"), F.col("_previous"))["j"]).alias("_before"),
            )
            aggs = [
                F.sum(F.when(F.col("_before").isNull() | (F.col("_before") != F.col("_near.j")), 1)
                      .otherwise(0)).alias("_changes"),
                *[F.avg(F.col("features")[i]).alias(f"c{i}") for i in range(dim)],
            ]
            if mode == "converged":
                aggs += [F.max_by(F.col("features"), F.col("_near.d")).alias("_far"),
                         F.max(F.col("_near.d")).alias("_far_d")]
            moved = labelled.groupBy(*group_cols, F.col("_near.j").alias("cluster")).agg(*aggs).collect()

        nxt = {key: [list(c) for c in cs] for key, cs in current.items()}
        changes = {key: 0 for key in active}
        farthest: dict = {}
        filled = {key: set() for key in active}
        for row in moved:
            key = _group_key(row, group_cols)
            j = row["cluster"]
            nxt[key][j] = [row[f"c{i}"] for i in range(dim)]
            filled[key].add(j)
            changes[key] += row["_changes"]
            if mode == "converged" and row["_far_d"] > farthest.get(key, (0.0, None))[0]:
                farthest[key] = (row["_far_d"], list(row["_far"]))
        reseeded = set()
        if mode == "converged":
            for key in active:
                empty = [j for j in range(k) if j not in filled[key]]
                if empty and key in farthest and farthest[key][0] > 0:
                    nxt[key][empty[0]] = farthest[key][1]
                    reseeded.add(key)
        if rounds > 1:
            settled = {key for key in active if changes[key] == 0 and key not in reseeded}
            for key in settled:
                nxt[key] = current[key]
            active -= settled
        previous, current = current, nxt

    if mode == "converged":
        current = _ordered_nonempty(kept, group_cols, current)
    kept.unpersist()
    labelled = _with_centres(points, group_cols, current, None).select(
        *group_cols, *carry, "features",
        nearest_centre(F.col("features"), F.col("_centres"))["j"].alias("cluster"),
    )
    return KMeansResult(labelled=labelled, centres=current, rounds=rounds)


def _ordered_nonempty(points: DataFrame, group_cols, current: dict) -> dict:
    """Drop centres that attract no point and order the rest ascending."""
    used = (
        _with_centres(points, group_cols, current, None)
        .select(*group_cols, nearest_centre(F.col("features"), F.col("_centres"))["j"].alias("j"))
        .groupBy(*group_cols, "j").count()
        .collect()
    )
    keep: dict = {}
    for row in used:
        keep.setdefault(_group_key(row, group_cols), set()).add(row["j"])
    return {
        key: sorted((cs[j] for j in keep.get(key, ())), key=lambda c: tuple(c))
        for key, cs in current.items() if key in keep
    }


def mllib_start(points: DataFrame, dim: int, k: int, seed: int = 1) -> list[list[float]]:
    """k starting centres from MLlib's k-means (k-means|| initialisation) on one group.

    MLlib may return fewer centres than k when there are fewer distinct
    points; the list is padded with copies, which the converged mode drops.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = points.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(vectors)
    centres = [list(map(float, c))[:dim] for c in model.clusterCenters()]
    while len(centres) < k:
        centres.append(list(centres[-1]))
    return sorted(centres)
