"""How columns of a sparse table go together, for every two columns at once.

A *case* (an economy and year, say) is one row of the sparse table: a list of the columns it has, with their values.
Matching columns by joining the table with itself would make a row for every two cells of a case. Here tasks take some
thousand cases at a time, lay them out as a matrix and add up all pairs of columns in it; only these sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOMENTS = ["n", "mean_left", "mean_right", "square_left", "square_right", "product", "min_left", "max_left", "min_right", "max_right"]


def number_columns(cells: DataFrame, column: str | Sequence[str]) -> DataFrame:
    """``place`` of every distinct column, from 0 in code-point order. There is one row per column, so few."""
    names = [column] if isinstance(column, str) else list(column)
    return cells.select(*names).distinct().withColumn("place", F.row_number().over(Window.orderBy(*names)) - 1)


def gather_cases(cells: DataFrame, case: Sequence[str]) -> DataFrame:
    """One row per case with its ``cells``, an array of (place, value). A case has each column at most once."""
    return cells.groupBy(*case).agg(F.collect_list(F.struct("place", F.col("value").cast("double").alias("value"))).alias("cells"))


def _pairwise(cases: DataFrame, sums: Callable[[np.ndarray], Iterator[dict[str, np.ndarray]]], schema: str) -> DataFrame:
    """Apply ``sums`` to matrices of cases by columns, with NaN where a case lacks a column."""
    names = [part.split()[0] for part in schema.split(", ")]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cells")
            if not len(batch):
                continue
            place, value = (cells.flatten().field(i).to_numpy() for i in (0, 1))
            columns, at = np.unique(place.astype(np.int64), return_inverse=True)
            table = np.full((len(batch), len(columns)), np.nan)
            table[np.repeat(np.arange(len(batch)), cells.value_lengths().to_numpy()), at] = value
            for found in sums(table):
                found["left"], found["right"] = columns[found["left"]], columns[found["right"]]
                yield pa.RecordBatch.from_arrays([pa.array(found[name]) for name in names], names)

    return cases.select("cells").mapInArrow(add_up, schema)


def _counts(table: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    has = (~np.isnan(table)).astype(np.float32)  # exact up to 16 million cases a batch
    together = np.triu(has.T @ has).astype(np.int64)
    left, right = np.nonzero(together)
    yield {"left": left, "right": right, "n": together[left, right]}


def _moments(table: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Per column, its moments with itself and every later column over the cases that have both."""
    for i in range(table.shape[1]):
        y = table[~np.isnan(table[:, i]), i:]
        both = ~np.isnan(y)
        n = both.sum(0)
        right = np.flatnonzero(n)
        y, both, n = y[:, right], both[:, right], n[right]
        x = np.broadcast_to(y[:, :1], y.shape)
        mean_x, mean_y = (np.where(both, z, 0).sum(0) / n for z in (x, y))
        off_x, off_y = np.where(both, x - mean_x, 0), np.where(both, y - mean_y, 0)
        yield {
            "left": np.full(len(right), i), "right": right + i, "n": n, "mean_left": mean_x, "mean_right": mean_y,
            "square_left": (off_x * off_x).sum(0), "square_right": (off_y * off_y).sum(0), "product": (off_x * off_y).sum(0),
            "min_left": np.where(both, x, np.inf).min(0), "max_left": np.where(both, x, -np.inf).max(0),
            "min_right": np.where(both, y, np.inf).min(0), "max_right": np.where(both, y, -np.inf).max(0),
        }


def pair_counts(cases: DataFrame) -> DataFrame:
    """left, right (places, left <= right) and n, the number of cases that have both columns."""
    return _pairwise(cases, _counts, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))


def pair_moments(cases: DataFrame) -> DataFrame:
    """left, right (places, left <= right) and, over the cases that have both columns: n, the means, the sums of squares
    and products around them, and the extremes.

    Sums around the means of a batch are moved to the common mean before they are added, so large values with
    a small spread keep their digits.
    """
    kinds = ["long" if m == "n" else "double" for m in MOMENTS]
    parts = _pairwise(cases, _moments, "left long, right long, " + ", ".join(f"{m} {k}" for m, k in zip(MOMENTS, kinds)))
    pair = Window.partitionBy("left", "right")
    mean = {s: F.sum(F.col("n") * F.col(f"mean_{s}")).over(pair) / F.sum("n").over(pair) for s in ("left", "right")}
    parts = parts.withColumns({f"_{s}": m for s, m in mean.items()})
    off = {s: F.col(f"mean_{s}") - F.col(f"_{s}") for s in ("left", "right")}
    return parts.groupBy("left", "right").agg(
        F.sum("n").alias("n"), F.first("_left").alias("mean_left"), F.first("_right").alias("mean_right"),
        F.sum(F.col("square_left") + F.col("n") * off["left"] * off["left"]).alias("square_left"),
        F.sum(F.col("square_right") + F.col("n") * off["right"] * off["right"]).alias("square_right"),
        F.sum(F.col("product") + F.col("n") * off["left"] * off["right"]).alias("product"),
        *[getattr(F, how)(f"{how}_{s}").alias(f"{how}_{s}") for s in ("left", "right") for how in ("min", "max")])


def correlation(moments: DataFrame) -> DataFrame:
    """left, right, n and Pearson's correlation; null where all values of a column are equal."""
    varies = (F.col("min_left") < F.col("max_left")) & (F.col("min_right") < F.col("max_right"))
    r = F.try_divide(F.col("product"), F.sqrt("square_left") * F.sqrt("square_right"))
    return moments.select("left", "right", "n", F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))
