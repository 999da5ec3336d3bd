"""The curated panel as a Parquet table partitioned by indicator_code.

Partitioning by indicator lets every single-indicator job prune to its own
folder. Within a partition rows are sorted by economy and year, so Parquet
min/max statistics also prune by economy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.panel import PANEL_COLUMNS
from panelkit.sources.schemas import PANEL


def write_panel_table(panel: DataFrame, path: str) -> None:
    """Write ``panel``, replacing the whole table.

    The rows are rebalanced on indicator_code first: adaptive execution sizes
    the write tasks from the data, splitting a hot indicator over several
    files and packing small indicators together, instead of every task writing
    a small file for every indicator it happens to hold.
    """
    (
        panel.select(*PANEL_COLUMNS)
        .hint("rebalance", "indicator_code")
        .sortWithinPartitions("indicator_code", "country_code", "year")
        .write.mode("overwrite")
        .partitionBy("indicator_code")
        .parquet(path)
    )


def read_panel_table(spark: SparkSession, path: str) -> DataFrame:
    """The curated panel table in panel column order."""
    return spark.read.schema(PANEL).parquet(path).select(*PANEL_COLUMNS)
