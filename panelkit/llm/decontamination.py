"""Find short test items inside long documents by MinHash, verified by exact containment.

A document that holds a test item is mostly something else, so that whole-document sketches are blind to it.
Items are therefore parted by size, and each class searches the document in overlapping windows of twice its
largest size: an item then lies whole in some window of like size, and the two share a minimum in one of
``HASHES`` hash functions all but surely. Windows that have none of the items' minima can't match and are not
sketched at all. What is found counts if the document has at least ``threshold`` of the item's shingles.

Words are compared without case and punctuation. An item of fewer words than a shingle is one shingle of all
its words. Items and documents without words match nothing; repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.words import NOT_ALPHANUMERIC, mix, ngrams, read_words
from panelkit.session import job_dir

HASHES = 64
#: Items searched for in one pass over the documents.
BLOCK = 20_000
_SEEDS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64)


def _minima(sets: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """The MinHash signature of each row of ``sets``; filled: which of its places hold a shingle."""
    return np.stack([np.where(filled, mix(sets ^ seed), np.uint64(2**64 - 1)).min(axis=1) for seed in _SEEDS], axis=1)


class _SizeClass:
    """Items of one shingle length with at most ``size`` shingles and more than half of that."""

    def __init__(self, size: int, items: list[tuple[int, np.ndarray]]):
        self.size, self.items = size, items
        sets = np.zeros((len(items), size), np.uint64)
        filled = np.zeros(sets.shape, bool)
        for i, (_, shingles) in enumerate(items):
            sets[i, : len(shingles)], filled[i, : len(shingles)] = shingles, True
        signature = _minima(sets, filled) ^ _SEEDS
        by = np.argsort(signature, axis=None)
        self.minima, self.owner = signature.ravel()[by], np.repeat(np.arange(len(items)), HASHES)[by]
        least = [sets[np.arange(len(sets)), np.where(filled, mix(sets ^ s), np.uint64(2**64 - 1)).argmin(axis=1)] for s in _SEEDS]
        self.telling = np.unique(np.concatenate(least))

    def candidates(self, shingles: np.ndarray, text: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs that share a minimum in some window; first: each text's first shingle, and the end."""
        row = np.minimum(np.searchsorted(self.telling, shingles), len(self.telling) - 1)
        at = np.flatnonzero(self.telling[row] == shingles)
        begin, owner = first[text[at]], text[at]
        number = (at - begin) // self.size  # windows start at every multiple of size and are twice as long
        window = np.unique(np.concatenate([begin + number * self.size, np.maximum(begin, begin + (number - 1) * self.size)]))
        found: set[tuple[int, int]] = set()
        for part in np.array_split(window, len(window) // 2048 + 1):
            if not len(part):
                continue
            owner = text[part]
            place = part[:, None] + np.arange(2 * self.size)
            filled = place < first[owner + 1][:, None]
            signature = _minima(shingles[np.where(filled, place, 0)], filled) ^ _SEEDS
            left, right = (np.searchsorted(self.minima, signature, side) for side in ("left", "right"))
            for w, h in zip(*np.nonzero(right > left)):
                found.update((int(owner[w]), int(i)) for i in self.owner[left[w, h] : right[w, h]])
        return found


def _classes(items: list[tuple[int, str]], shingle: int) -> dict[int, list[_SizeClass]]:
    """Size classes of the items, by shingle length."""
    sets: dict[tuple[int, int], list] = {}
    texts = pa.array([t for _, t in items], pa.string())
    for words in read_words(texts, separators=NOT_ALPHANUMERIC):
        shingles, text = ngrams(words, words.hashes(), shingle)
        edge, n = np.searchsorted(text, np.arange(len(words.first))), words.counts()
        for i in np.flatnonzero(n):
            own = np.unique(shingles[edge[i] : edge[i + 1]])
            size = 1 << int(len(own) - 1).bit_length()
            sets.setdefault((min(shingle, int(n[i])), size), []).append((items[words.rows[0] + i][0], own))
    out: dict[int, list[_SizeClass]] = {}
    for (length, size), members in sorted(sets.items()):
        out.setdefault(length, []).append(_SizeClass(size, members))
    return out


def _caseless(text: str) -> Column:
    """The same text for every spelling in small and capital letters, whatever the alphabet: ß equals SS, ς equals Σ."""
    return F.upper(F.lower(F.col(text).cast("string")))


def find_test_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
                    shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, item_id and containment of every test item found in a document.

    The items travel in blocks of ``BLOCK``, each of which takes one pass over the documents.
    """
    spark = docs.sparkSession
    out, schema = job_dir(spark, "test-items"), "doc_id long, item_id long, containment double"
    spark.createDataFrame([], schema).write.parquet(out)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), _caseless(text).alias("text"))
    rows = items.select(F.col(item_id).cast("long"), _caseless(text)).toLocalIterator()
    while block := [tuple(r) for r in islice(rows, BLOCK)]:
        classes = spark.sparkContext.broadcast(_classes(block, shingle))

        def search(batches: Iterator[pa.RecordBatch], classes=classes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found = batch.column("doc_id").to_pylist(), []
                for words in read_words(batch.column("text"), separators=NOT_ALPHANUMERIC):
                    hashes = words.hashes()
                    for length, sizes in classes.value.items():
                        shingles, owner = ngrams(words, hashes, length)
                        first = np.searchsorted(owner, np.arange(len(words.first)))
                        for part in sizes if len(shingles) else ():
                            for t, i in part.candidates(shingles, owner, first):
                                item, own = part.items[i]
                                share = np.isin(own, shingles[first[t] : first[t + 1]]).mean()
                                if share >= threshold:
                                    found.append((ids[words.rows[0] + t], item, float(share)))
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "item_id", "containment"])

        texts.mapInArrow(search, schema).write.mode("append").parquet(out)
        classes.unpersist()
    return spark.read.parquet(out)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_test_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
