"""Deal documents into shards of near-equal bytes, tokens and rows by vector bin packing.

Equal texts form a group, which stays in one shard unless it is larger than a whole shard. Groups too small
to matter alone are packed together in cells by their text's hash, so that what is packed is a table of
bounded size, whatever the corpus: some thousand cells and large groups. They are placed from the largest on,
each in the shard whose residual capacity (bytes, tokens, rows) has the highest dot product with it.

A null text has no bytes and counts as equal to an empty one. Every row is placed, repeated ids too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import job_dir

#: A group with more than one in so many of all bytes, tokens or rows is placed on its own.
CELLS = 4096
MEASURES = ("size", "tokens", "rows")
#: How much each measure weighs in the dot product. Bytes come first where a large group makes it impossible
#: to balance all three.
WEIGHTS = np.array([8.0, 1.0, 1.0])


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document what packing needs: id, bytes + 1, white-space tokens (about), hashes of the text."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(value) + 1).cast("long").alias("size"),
        (F.length(value) - F.length(F.translate(value, " \n\t", "")) + 1).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        F.xxhash64(value).alias("text_hash"),
    )


def pack_vectors(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; items: one row of measures each, every measure as a share of its total."""
    residual, shard = np.full((shards, items.shape[1]), 1 / shards), np.zeros(len(items), np.int64)
    for i in np.argsort(-items.max(axis=1, initial=0), kind="stable"):
        shard[i] = np.argmax(residual @ (WEIGHTS * items[i]))
        residual[shard[i]] -= items[i]
    return shard


def deal_into_shards(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard, and slot, its gapless number within the shard."""
    spark = docs.sparkSession
    narrow = job_dir(spark, "shards")
    measured(docs, doc_id, text).write.parquet(narrow)
    rows = spark.read.parquet(narrow)
    total = rows.agg(*(F.coalesce(F.sum(m), F.lit(0)) for m in MEASURES)).first()
    sums = [F.sum(m).alias(m) for m in MEASURES]
    share = F.greatest(*(F.col(m) / max(t, 1) for m, t in zip(MEASURES, total)))

    # At most 3 * CELLS groups can be that large. Their rows are numbered in parts no larger than a cell.
    large = rows.groupBy("text_hash").agg(*sums).where(share > 1 / CELLS).withColumn("share", share).collect()
    large.sort(key=lambda g: g["text_hash"])
    parts = [int(np.ceil(g["share"] * CELLS)) for g in large]
    first = CELLS + np.cumsum([0, *parts])
    table = [(g["text_hash"], int(at), n) for g, at, n in zip(large, first, parts)]
    groups = F.broadcast(spark.createDataFrame(table, "text_hash long, first_cell int, parts int"))
    cell = F.coalesce(F.expr("first_cell + pmod(xxhash64(doc_id), parts)"), F.pmod("text_hash", F.lit(CELLS))).cast("int")
    rows = rows.join(groups, "text_hash", "left").withColumn("cell", cell)

    cells = sorted(tuple(r) for r in rows.groupBy("cell").agg(*sums).collect())
    ids = np.array([c[0] for c in cells], np.int64)
    vectors = np.array([c[1:] for c in cells], float).reshape(-1, len(MEASURES)) / np.maximum(total, 1)
    # A group that fits in a shard is one item, whatever its parts; all else are items of their own.
    item = np.where(ids < CELLS, ids, first[np.maximum(np.searchsorted(first, ids, "right") - 1, 0)])
    whole = {int(at) for g, at in zip(large, first) if g["share"] <= 1 / shards}
    item = np.where((ids >= CELLS) & ~np.isin(item, list(whole)), ids, item)
    distinct, back = np.unique(item, return_inverse=True)
    summed = np.zeros((len(distinct), len(MEASURES)))
    np.add.at(summed, back, vectors)
    shard = pack_vectors(summed, shards)[back]

    offset, filled = [], [0] * shards
    for s, c in zip(shard.tolist(), cells):
        offset.append(filled[s])
        filled[s] += c[3]
    placed = [(int(i), int(s), o) for i, s, o in zip(ids, shard, offset)]
    where = F.broadcast(spark.createDataFrame(placed, "cell int, shard int, first_slot long"))
    slot = F.col("first_slot") + F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_hash")) - 1
    return rows.join(where, "cell").select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    dealt = deal_into_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
