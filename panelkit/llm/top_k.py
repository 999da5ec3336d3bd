"""Exact top-k search by inner product: every query against every row, one term at a time.

Queries travel to the tasks in sets of bounded size; each set is one pass over all rows, whose best rows
per task Spark merges. Within a task, each block of queries meets some rows at a time: each term (vector
component) of the queries scatters its weighted postings into a dense array of scores, from which only scores
that can still be among the best are taken. The rows are written once, and every pass reads them from there.

Vectors that are null, or hold null or non-finite components, take no part. Vectors may differ in length;
a missing component is 0. Rows whose id equals the query's own are no candidates. Equal scores rank by id.
Query rows that share an id are searched and ranked each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import job_dir

#: Queries and rows scored at a time.
BLOCK, ROWS = 2048, 1024
#: Vector components of the queries of one pass, about: 32 MB in each task.
PASS = 1 << 22


def quantised(vector: Column, scale: int = 1024) -> Column:
    """Components as floor(scale * x), reckoned in double; null where the vector can't take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _dense(vectors: pa.ListArray) -> np.ndarray:
    """Rows by terms, filled up with zeros."""
    length = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(length), length.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < length[:, None]] = vectors.flatten().to_numpy()
    return out


class _Best:
    """The k best (score, id) of each query so far."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(len(queries), np.iinfo(np.int64).min)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """scores: queries by rows."""
        if scores.shape[1] >= self.k:  # what is below this chunk's own k-th score can go at once
            asking = np.flatnonzero(np.isin(ids, self.queries))
            own = self.queries[:, None] == ids[asking]
            scores[:, asking] = np.where(own, np.iinfo(np.int64).min, scores[:, asking])
            self.least = np.maximum(self.least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, row = np.nonzero(scores >= self.least[:, None])
        other = ids[row] != self.queries[query]
        query, row = query[other], row[other]
        query, score, id_ = np.append(self.query, query), np.append(self.score, scores[query, row]), np.append(self.id, ids[row])
        order = np.lexsort((id_, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.query, self.score, self.id = query[rank < self.k], score[kept], id_[kept]
        last = rank == self.k - 1
        self.least[query[last]] = score[order][last]


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, accumulated term by term from the rows' postings."""
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for term in range(min(queries.shape[1], rows.shape[1])):
        weight, asking = queries[:, term], np.flatnonzero(queries[:, term])
        posted = np.flatnonzero(rows[:, term])
        if len(asking) == len(queries) and len(posted) == len(rows):
            scores += weight[:, None] * rows[:, term]
        elif len(asking) and len(posted):
            scores[np.ix_(asking, posted)] += weight[asking, None] * rows[posted, term]
    return scores


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = queries.toLocalIterator()
    while block := list(islice(rows, BLOCK)):
        yield np.array([r[0] for r in block], np.int64), _dense(pa.array([r[1] for r in block], pa.list_(pa.int64())))


def _passes(queries: DataFrame) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """As many blocks together as one pass over the rows can serve."""
    held, size = [], 0
    for block in _blocks(queries):
        held.append(block)
        size += block[1].size
        if size >= PASS:
            yield held
            held, size = [], 0
    if held:
        yield held


def exact_top_k(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """rows: ``id`` long and ``vector`` array of long. Returns query_id, rank from 1, vec_id and score."""
    spark = rows.sparkSession
    out = job_dir(spark, "top-k")
    rows.where("id is not null and vector is not null").select("id", "vector", is_query.alias("is_query")).write.parquet(f"{out}/rows")
    rows, out = spark.read.parquet(f"{out}/rows"), f"{out}/found"
    found = "query long, query_id long, vec_id long, score long"  # query: its place in the pass
    spark.createDataFrame([], "query_id long, rank int, vec_id long, score long").write.parquet(out)
    for blocks in _passes(rows.where("is_query").select("id", "vector")):

        def search(batches: Iterator[pa.RecordBatch], blocks=blocks) -> Iterator[pa.RecordBatch]:
            best = [_Best(ids, k) for ids, _ in blocks]
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    part = batch.slice(at, ROWS)
                    vectors, row_ids = _dense(part.column("vector")), part.column("id").to_numpy()
                    for b, (_, queries) in zip(best, blocks):
                        b.add(_scores(queries, vectors), row_ids)
            for i, b in enumerate(best):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (b.query + i * BLOCK, b.queries[b.query], b.id, b.score)], ["query", "query_id", "vec_id", "score"])

        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        merged = rows.select("id", "vector").mapInArrow(search, found).withColumn("rank", F.row_number().over(order))
        merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(out)
    return spark.read.parquet(out)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best partners of every hundredth embedding among all embeddings."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    rows = table.select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return exact_top_k(rows, F.col("id") % 100 == 0)
