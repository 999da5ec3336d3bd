"""Related articles, trending words and alerts against reference SQL and hand-worked cases."""

from __future__ import annotations

import math
import os

import pytest
from panelkit.operators.trending import trending_terms
from panelkit.plans import search_sql
from panelkit.streaming import alerts
from tests.oracle import assert_same_rows, normalise

BODIES = "article_id bigint, title string, body string"


def test_trending_words_worked_case(spark):
    # Made-up articles: in the second month both of 2 use "flood", before 1 of 4. One has no date and one is repeated.
    rows = [(i, "flood dry" if i == 1 else "dry", "2020-01-31 23:59:59") for i in range(1, 5)]
    rows += [(5, "Flood, flood", "2020-02-01 00:00:00"), (6, "flood", "2020-02-29 12:00:00"), (6, "flood", "2020-02-29 12:00:00"), (7, "flood", None)]
    docs = spark.createDataFrame(rows, "article_id bigint, body string, at string").selectExpr("article_id", "body", "CAST(at AS timestamp) AS published_at")
    got = [(str(r.month), *r[1:4], round(r.score, 6)) for r in trending_terms(docs).collect()]
    assert got == [("2020-02-01", 1, "flood", 2, 3.819085)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        assert [str(r.month) for r in trending_terms(docs).collect()] == ["2020-02-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _arrive(spark, source, rows):
    spark.createDataFrame(rows, "article_id bigint, outlet string, title string, body string, lang string, published_at timestamp").coalesce(1).write.mode("append").parquet(source)


def test_alerts_are_raised_once_over_restarts(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    first = (1, "o", "One", "Naik! harga", "id", None)  # made-up articles
    searches = ["harga naik", "Harga", "harga naik", "?!"]
    _arrive(spark, source, [first, first, (2, "o", None, "hargai naik", "id", None)])
    assert sorted(tuple(r)[:3] for r in alerts.stream_news_alerts(spark, source, searches, out).collect()) == [("Harga", 1, "One"), ("harga naik", 1, "One")]
    _arrive(spark, source, [first, (3, "o", "Three", "harga", "id", None)])
    again = alerts.stream_news_alerts(spark, source, searches, out, files_per_trigger=1)
    assert sorted(tuple(r)[:3] for r in again.collect()) == [("Harga", 1, "One"), ("Harga", 3, "Three"), ("harga naik", 1, "One")]
    assert os.path.isdir(f"{out}/checkpoints/alerts")


def test_alerts_equal_one_search_of_all_articles(spark, odd, tmp_path):
    source = str(tmp_path / "source")
    spark.read.parquet(odd + "/articles.parquet").repartition(5).write.parquet(source)
    found = alerts.stream_news_alerts(spark, source, out_dir=str(tmp_path / "out"), files_per_trigger=2)
    assert_same_rows(found, search_sql.NEWS_ALERTS_SQL, odd)
    assert alerts.match_searches(spark.read.parquet(source), ["", " - "]).count() == 0
