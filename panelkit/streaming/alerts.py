"""Standing searches over arriving news: every match is told once.

Articles are matched as they arrive and the matches appended to a Parquet table. What has been told is kept as
streaming state, one entry per search and matching article, so that an article delivered again raises no second
alert, however much later. For very many alerts let the session keep state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``), outside the executors' heap.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.functions.text import NON_WORD, terms
from panelkit.session import job_dir
from panelkit.sources.schemas import ARTICLES

DEFAULT_SEARCHES = ("energy", "electricity", "listrik", "harga naik", "banjir")
ALERTS = "search string, article_id long, title string, published_at timestamp"


def match_searches(articles: DataFrame, searches: Sequence[str]) -> DataFrame:
    """(search, article_id, title, published_at) for every article that holds all words of a search, in any order.

    Case and punctuation don't matter. A search without words matches nothing; one listed twice counts once.
    """
    words = {search: sorted(set(re.sub(NON_WORD, " ", search).lower().split())) for search in searches}
    matches = [F.when(F.forall(F.array(*map(F.lit, needed)), lambda w: F.array_contains(F.col("_terms"), w)), F.lit(search))
               for search, needed in words.items() if needed]
    found = F.array_compact(F.array(*matches)) if matches else F.array().cast("array<string>")
    kept = ("article_id", "title", "published_at")
    return articles.select(*kept, terms("body").alias("_terms")).select(F.explode(found).alias("search"), *kept)


def start_news_alerts(spark: SparkSession, source_dir: str, out: str, searches: Sequence[str] = DEFAULT_SEARCHES,
                      files_per_trigger: int = 8, available_now: bool = True, processing_time: str = "1 second") -> StreamingQuery:
    """Start appending alerts to ``<out>/alerts`` for the Parquet files that arrive in ``source_dir``, oldest first.

    Progress is kept under ``<out>/checkpoints``: started again with the same ``out``, the job goes on where it
    stopped, and nothing is lost or told twice.
    """
    arriving = spark.readStream.schema(ARTICLES).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    alerts = match_searches(arriving, searches).dropDuplicates(["search", "article_id"])
    writer = (alerts.writeStream.format("parquet").option("path", f"{out}/alerts")
              .option("checkpointLocation", f"{out}/checkpoints/alerts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(f"{out}/alerts")


def stream_news_alerts(spark: SparkSession, source_dir: str, searches: Sequence[str] = DEFAULT_SEARCHES,
                       out_dir: str | None = None, files_per_trigger: int = 8) -> DataFrame:
    """Raise the alerts of every file now in ``source_dir`` and return all alerts so far."""
    out = job_dir(spark, "stream_news_alerts", out_dir)
    start_news_alerts(spark, source_dir, out, searches, files_per_trigger).awaitTermination()
    return read_alerts(spark, out)
