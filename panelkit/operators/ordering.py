"""Numbering rows in a global order without funnelling them through one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition. ``number_rows`` instead range-partitions and sorts the rows, tags
each with ``monotonically_increasing_id`` (partition index in the upper bits,
position inside the partition in the lower bits), checkpoints that so the tags
are fixed, counts rows per partition (one small row per partition) and adds
each partition's offset. Two passes over the data, all of it distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import ensure_checkpoint_dir

_ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... following ``order`` (which should be a total order)."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_tag"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running sum runs on a table of partition counts.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = F.col("_tag") - F.shiftleft(part, _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("int"))
        .drop("_tag", "_part", "_offset")
    )
