"""The ';' tier report and the one-line centres file.

A report has a header ``CountryCode;CountryName;<measure>;Cluster``; the
measure's name varies between reports, so the reader binds columns by position
and never by header name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.schemas import TIER_REPORT


def write_cluster_report(rows: DataFrame, path: str, measure_col: str, measure_name: str = "AvgElectricity",
                         code_col: str = "country_code", name_col: str = "country_name",
                         cluster_col: str = "cluster") -> None:
    """Write ``code;name;measure;cluster`` rows under a header naming the measure.

    Spark's CSV writer quotes a field holding the separator or a quote, and
    trimming is switched off, so names with commas, apostrophes, quotes or
    edge spaces read back unchanged.
    """
    (
        rows.select(
            F.col(code_col).alias("CountryCode"),
            F.col(name_col).alias("CountryName"),
            F.col(measure_col).alias(measure_name),
            F.col(cluster_col).alias("Cluster"),
        )
        .orderBy("CountryCode")
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", ";")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def literal_path(path: str) -> str:
    """Escape glob characters so a name such as ``[B]_1_report.txt`` is read as is."""
    return "".join("\\" + ch if ch in "[]{}*?" else ch for ch in path)


def read_cluster_report(spark: SparkSession, path: str, literal: bool = True) -> DataFrame:
    """Read a tier report, binding code, name, measure and cluster by position.

    LF and CRLF line ends, negative values and scientific notation all parse,
    and a quoted name may span lines. With ``literal`` the path's glob characters are taken literally.
    """
    path = literal_path(path) if literal else path
    return (
        spark.read.schema(TIER_REPORT)
        .option("header", True)
        .option("sep", ";")
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_centres_line(spark: SparkSession, centres: Sequence[float], path: str) -> None:
    """One ';' line holding the centres of clusters 0 to k-1 in order."""
    line = ";".join(repr(float(c)) for c in centres)
    spark.createDataFrame([(line,)], "value string").write.mode("overwrite").text(path)


def read_centres_line(spark: SparkSession, path: str) -> list[float]:
    """The centres written by ``write_centres_line``."""
    row = spark.read.text(path).first()
    return [] if row is None or not row[0] else [float(x) for x in row[0].split(";")]
