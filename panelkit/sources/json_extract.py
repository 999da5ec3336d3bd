"""Indicator extracts as JSON records.

The writer emits JSON Lines part files (one record per line). The reader takes
both JSON Lines and files holding one JSON array per line, where every array
element becomes a row; a null or missing field reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json_extract(records: DataFrame, path: str) -> None:
    """Write ``records`` as JSON Lines part files, replacing ``path``."""
    records.write.mode("overwrite").json(path)


def read_json_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON Lines or array-per-line files bound to ``schema``."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
