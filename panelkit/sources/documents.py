"""News files: one article per line, tab-separated, no quoting or escaping.

Fields are ``id<TAB>title<TAB>body``; fields after the third are ignored and
an empty field reads as null. Lines are split on the tab character directly,
so a title that starts with a double quote stays one field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_BREAKS = r"[\t\r\n]"


def flatten_field(column: str | Column) -> Column:
    """Replace every tab, carriage return and line feed by one space."""
    col = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(col, _LINE_BREAKS, " ")


def write_documents(articles: DataFrame, path: str, id_col: str = "article_id",
                    title_col: str = "title", body_col: str = "body") -> None:
    """One line per article: id, title, body separated by tabs; nulls as empty fields."""
    line = F.concat_ws(
        "\t",
        F.col(id_col).cast("string"),
        F.coalesce(flatten_field(title_col), F.lit("")),
        F.coalesce(flatten_field(body_col), F.lit("")),
    )
    articles.select(line.alias("value")).write.mode("overwrite").text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, title and body of every line, split on tabs."""
    fields = F.split(F.col("value"), "\t", -1)

    def field(i: int) -> Column:
        return F.nullif(F.get(fields, i), F.lit(""))

    return spark.read.text(path).select(
        field(0).cast("bigint").alias("doc_id"),
        field(1).alias("title"),
        field(2).alias("body"),
    )
