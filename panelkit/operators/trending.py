"""Words that a month's documents use more than all documents before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.text import terms
from panelkit.operators.tfidf import distinct_documents


def month_of(instant: Column) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int")), "month")


def log_likelihood_ratio(a: Column, n_a: Column, b: Column, n_b: Column) -> Column:
    """How surely the shares a / n_a and b / n_b differ: 2 * the sum of o * ln(o / e) over the four counts."""
    def part(observed: Column, total: Column, both: Column) -> Column:
        expected = total * both / (n_a + n_b)
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    with_term, without = a + b, n_a + n_b - a - b
    return 2 * (part(a, n_a, with_term) + part(n_a - a, n_a, without) + part(b, n_b, with_term) + part(n_b - b, n_b, without))


def trending_terms(docs: DataFrame, n: int = 10, id_col: str = "article_id", body: str = "body", at: str = "published_at") -> DataFrame:
    """(month, position, term, n_articles, score): each month's ``n`` terms whose share of documents rose most surely.

    A month is compared with all months before it, so the first has no rows. Documents without a date don't
    count. Terms are counted per month before they are shuffled, so a word of every document moves few rows.
    """
    dated = distinct_documents(docs.where(F.col(at).isNotNull()), id_col).withColumn("month", month_of(F.col(at)))
    used = dated.select("month", F.explode(F.array_distinct(terms(body))).alias("term"))
    counts = used.groupBy("month", "term").agg(F.count(F.lit(1)).alias("a"))
    before = Window.partitionBy("term").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("b", F.coalesce(F.sum("a").over(before), F.lit(0)))
    # One row per month, few enough for a window over all of them.
    sizes = docs.where(F.col(at).isNotNull()).select(id_col, month_of(F.col(at)).alias("month")).distinct().groupBy("month").agg(F.count(F.lit(1)).alias("n_a"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("n_b", F.sum("n_a").over(earlier)).where("n_b > 0")
    rising = counts.join(sizes, "month").where("a * n_b > b * n_a")
    scored = rising.withColumn("score", log_likelihood_ratio(*map(F.col, ("a", "n_a", "b", "n_b"))))
    order = Window.partitionBy("month").orderBy(F.desc("score"), "term")
    ranked = scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    return ranked.select("month", "position", "term", F.col("a").alias("n_articles"), "score")
