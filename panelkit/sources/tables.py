"""Scans of the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet, bound to its declared schema.

    Column pruning and filter pushdown reach the Parquet scan unchanged.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
