"""Headerless delimited text: trend rows (';') and friend records (',').

Fields are bound by position to a declared schema; an empty field reads as
null and a null is written as an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Headerless rows bound to ``schema`` by position; empty fields read as null."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_delimited(rows: DataFrame, path: str, sep: str = ";", partition_by: list[str] | None = None,
                    rows_per_file: int = 0) -> None:
    """Write headerless rows; fields keep their leading and trailing spaces. 0 sets no limit to a file's rows."""
    writer = (rows.write.mode("overwrite").option("sep", sep).option("header", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("maxRecordsPerFile", rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
