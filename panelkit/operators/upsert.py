"""A panel that takes its observations batch by batch.

Each batch (a release, or a trigger of a stream) is reduced to one winning row per key and written to a folder of its
own. A batch that is retried or delivered again replaces its folder whole, so it can't count twice. What a batch costs
depends on its own rows only; nothing stored is read or rewritten for it.

The panel is the winner of each key over all batches. Winners of winners are winners, so neither the order in which
batches arrived nor rows they share matter: a late row of an older release never replaces a newer release's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from panelkit.operators.panel import PANEL_COLUMNS, PANEL_KEY, WINNER_ORDER, latest_per_key, usable_rows
from panelkit.sources.panel_table import write_panel_table
from panelkit.sources.schemas import PANEL


def store_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write the winning rows of a batch to ``<folder>/batch=<id>``, replacing what an earlier try left there."""
    latest_per_key(usable_rows(rows)).select(*PANEL_COLUMNS).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all stored batches, with their ``batch``; no rows before the first one."""
    schema = StructType([*PANEL, StructField("batch", LongType())])
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def merge_batches(batches: DataFrame, table: str) -> None:
    """Write the panel that ``batches`` add up to, partitioned by indicator, to ``table``."""
    write_panel_table(latest_per_key(batches.select(*PANEL_COLUMNS)), table)


def batch_changes(batches: DataFrame, batch: str = "batch") -> DataFrame:
    """Keys that each batch inserted, revised or left unchanged, when merged in the order of the column ``batch``.

    A key is *inserted* when no earlier batch has it, *revised* when the arriving row wins and its value differs from the
    one stored (null differs from any number), and *unchanged* when it wins with the same value. Rows that don't win
    count nowhere. A window holds the rows of one key, at most one per batch.
    """
    rank = F.struct(*WINNER_ORDER)
    stored = F.max(rank).over(Window.partitionBy(*PANEL_KEY).orderBy(batch).rowsBetween(Window.unboundedPreceding, -1))
    status = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(rank <= F.col("_stored"), None)
        .when(F.col("value").eqNullSafe(F.col("_stored.value")), "unchanged")
        .otherwise("revised")
    )
    counted = batches.withColumn("_stored", stored).withColumn("_status", status)
    return counted.groupBy(batch).agg(*[F.count_if(F.col("_status") == s).alias(s) for s in ("inserted", "revised", "unchanged")])
