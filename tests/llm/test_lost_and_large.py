"""Cases that must not pass silently: lost table files, very large counts, labels of other corpora, dates that meet."""

from __future__ import annotations

import datetime
import shutil

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit.llm import hash_tables, language_model, toxicity
from panelkit.llm.pseudonyms import pseudonym


def table_of(spark, counts, bits=2):
    """A written table of made-up keys and counts."""
    folder = hash_tables.mounted_folder(spark, "test-table")
    columns = {"key": "u8", "n": "u8"}

    def pack(batches):
        for _ in batches:
            keys = np.array(sorted(counts), np.uint64)
            yield hash_tables.pack({"key": keys, "n": np.array([counts[k] for k in sorted(counts)], np.uint64)}, bits)

    def merge(shard, arrays):
        found = hash_tables.sum_by_key(arrays)
        hash_tables.write_shard(folder, shard, {"key": found["key"], "n": hash_tables.compact(found["n"])})
        return pa.table({"n": [len(found["key"])]})

    one = spark.range(1, numPartitions=1).mapInArrow(pack, hash_tables.packed_schema(columns))
    hash_tables.build(one, columns, merge, "n long", 1 << bits).collect()
    return hash_tables.HashTable(folder, bits)


def test_counts_beyond_32_bits_survive(spark):
    table = table_of(spark, {5: 6_000_000_000, 1 << 63: 7})
    assert table.values(np.array([1 << 63, 5, 6], np.uint64), {"n": 0})["n"].tolist() == [7, 6_000_000_000, 0]
    assert language_model._sides({"key": language_model._pairs(*np.array([[1 << 40], [1 << 41]], np.uint64)), "n": np.array([1 << 40], np.uint64)})["n"].max() == 1 << 40


def test_a_lost_shard_is_an_error(spark, tmp_path):
    table = table_of(spark, {5: 1})
    assert table.values(np.array([1 << 63], np.uint64), {"n": 0})["n"].tolist() == [0]  # an empty shard isn't a lost one
    for lost, key in (("0.key.npy", 5), ("3.n.npy", 3 << 62), ("*", 5)):
        rest = tmp_path / f"without-{key}-{len(lost)}"
        shutil.copytree(table.folder, rest, ignore=shutil.ignore_patterns(lost))
        with pytest.raises(FileNotFoundError):
            hash_tables.HashTable(str(rest), 2).values(np.array([key], np.uint64), {"n": 0})


def test_labels_without_documents_crowd_nothing_out(spark):
    # "vile" stands for an offensive word.
    docs = spark.createDataFrame([(i, "so vile. red" if i % 2 else "so fine. red") for i in range(60)], "doc_id long, text string")
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, sample=60)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored)


def test_no_two_dates_share_a_pseudonym(spark):
    days = [datetime.date(1900, 1, 1) + datetime.timedelta(i) for i in range(73_049)]
    dates = [d.strftime("%d/%m/%Y") for d in days] + [d.strftime("%m/%d/%Y") for d in days if d.day > 12]
    changed = spark.createDataFrame([(d,) for d in dates], "date string").repartition(8).select(pseudonym(F.col("date"), "key").alias("date"))
    assert {r.date for r in changed.collect()} == set(dates)
