"""Interpolated modified Kneser-Ney bigram model, counted in Spark, for scoring texts.

Two jobs count words and word pairs into sorted hash tables in the shared folder; a third scores texts by
looking their pairs up in the memory-mapped tables. A text is its lower-cased words and one end token;
its first word follows a start token. Nothing is pruned: every pair of the training texts is kept.

The word counts tell words apart by 64 bits. Pairs hold 32 bits of either word, so that a pair is one
64-bit key; two words out of several million may then share their statistics as context.

Null and empty texts have one token, the end. An empty training table gives the uniform model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import hash_tables as tables
from panelkit.llm.words import mix, read_words

#: The end and start tokens, as hashes that no word is given on purpose.
END, START = np.uint64(0x0123456789ABCDEF), np.uint64(0xFEDCBA9876543210)
#: Keys that a task gathers before it sums them up and hands them on.
GATHER = 1 << 21
_INVERSES = (pow(0x94D049BB133111EB, -1, 2**64), pow(0xBF58476D1CE4E5B9, -1, 2**64))


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    for shift, inverse in zip((31, 27), _INVERSES):
        x = x ^ (x >> np.uint64(shift)) ^ (x >> np.uint64(2 * shift))
        x = x * np.uint64(inverse)
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _short(words: np.ndarray) -> np.ndarray:
    return words >> np.uint64(32)


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(_short(before) << np.uint64(32) | _short(word))


def _tokens(column: pa.Array) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: its rows, its tokens, what stands before each, and each text's first token."""
    for words in read_words(column, lower=True):
        n = words.counts() + 1
        last = np.cumsum(n) - 1
        tokens = np.full(n.sum(), END)
        is_word = np.ones(len(tokens), bool)
        is_word[last] = False
        tokens[is_word] = words.hashes()
        before = np.roll(tokens, 1)
        before[last - n + 1] = START
        yield words.rows, tokens, before, last - n + 1


@dataclass
class LanguageModel:
    folder: str
    bits: int
    train_tokens: int
    distinct: int
    discounts: tuple[float, float, float]  #: of pairs seen once, twice, more often
    lower_discounts: tuple[float, float, float]  #: the same for words, by how many words they follow
    distinct_pairs: int
    lower_left: float  #: what the lower discounts leave to be shared by all words, known or not


def _discounts(having: np.ndarray) -> tuple[float, float, float]:
    """Of n-grams seen once, twice, more often; having: how many n-grams were seen 1, 2, 3 and 4 times.

    Where a small corpus lacks one of these, the discount is 1/2 for it.
    """
    n = having.astype(float)
    if n.min() <= 0:
        return 0.5, 0.5, 0.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(float(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.01, k)) for k in (1, 2, 3))


def _gather(bits: int):
    """The task that counts words and pairs: rows of packed counts, the pairs' shards after the words'."""

    def hand_on(tokens: list[np.ndarray], pairs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for offset, keys in ((0, tokens), (1 << bits, pairs)):
            packed = tables.pack(tables.count_keys(np.concatenate(keys)), bits)
            shard = pa.array(packed.column(0).to_numpy() + offset, pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *packed.columns[1:]], packed.schema.names)
            keys.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs = [], []
        for batch in batches:
            for _, tokens, before, _ in _tokens(batch.column(0)):
                held.append(tokens)
                pairs.append(_pairs(before, tokens))
                if sum(map(len, held)) >= GATHER:
                    yield from hand_on(held, pairs)
        if held:
            yield from hand_on(held, pairs)

    return run


#: What distinct pairs say of a word: its followers, how many of them came once, twice and more often,
#: and how many different words stand before it.
SIDES = {"key": "u8", "n": "u8", "once": "u4", "twice": "u4", "more": "u4", "follows": "u4"}
#: Sums over a table: all counts, how many keys, and how many were seen once to four times.
SUMS = ("total", "keys", "seen1", "seen2", "seen3", "seen4")


def _sides(pairs: tables.Arrays) -> tables.Arrays:
    both, n = _unmix(pairs["key"]), pairs["n"]
    none = np.zeros(len(n), np.uint32)
    stands_first = [n, *((x).astype(np.uint32) for x in (n == 1, n == 2, n > 2)), none]
    stands_second = [np.zeros(len(n), np.uint64), none, none, none, none + np.uint32(1)]
    keys = np.concatenate([both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)])
    return tables.sum_by_key(dict(zip(SIDES, [mix(keys), *map(np.concatenate, zip(stands_first, stands_second))])))


def _sums(counts: np.ndarray) -> list[int]:
    return [int(counts.sum()), len(counts), *(int((counts == k).sum()) for k in (1, 2, 3, 4))]


def train(texts: DataFrame, text: str = "text") -> LanguageModel:
    """Count the texts' words and pairs; returns once the model's tables are written."""
    spark = texts.sparkSession
    bits, folder = tables.shard_bits(spark), tables.mounted_folder(spark, "language-model")
    counted = {"key": "u8", "n": "u4"}
    sums_schema = ", ".join(f"{c} long" for c in SUMS)

    def merge(shard: int, counts: tables.Arrays) -> pa.Table:
        """Write a shard of word or pair counts; return its sums and what its pairs say of words."""
        kind, shard = ("pairs", shard - (1 << bits)) if shard >> bits else ("words", shard)
        counts = tables.sum_by_key({"key": counts["key"], "n": counts["n"].astype(np.uint64)})
        tables.write_shard(f"{folder}/{kind}", shard, {"key": counts["key"], "n": tables.compact(counts["n"])})
        out = pa.table({"kind": [kind]} | {c: [v] for c, v in zip(SUMS, _sums(counts["n"]))})
        if kind == "pairs":
            out = pa.concat_tables([out, pa.Table.from_batches([tables.pack(_sides(counts), bits)])], promote_options="default")
        else:
            out = out.append_column("shard", pa.nulls(1, pa.int32()))
            for c in SIDES:
                out = out.append_column(c, pa.nulls(1, pa.binary()))
        return out.select(["kind", *SUMS, "shard", *SIDES])

    counts = texts.select(text).mapInArrow(_gather(bits), tables.packed_schema(counted))
    merged = tables.build(counts, counted, merge, f"kind string, {sums_schema}, {tables.packed_schema(SIDES)}", 2 << bits)
    merged.write.parquet(f"file://{folder}/merged")
    merged = spark.read.parquet(f"file://{folder}/merged")
    sums = {kind: np.array(s) for kind, *s in merged.where("kind is not null").groupBy("kind").agg(*map(F.sum, SUMS)).collect()}
    nothing = np.zeros(len(SUMS), int)
    discounts = _discounts(sums.get("pairs", nothing)[2:])

    def contexts(shard: int, sides: tables.Arrays) -> pa.Table:
        """Write what a shard of words gives as context and as follower."""
        s = tables.sum_by_key({c: v if c == "key" else v.astype(np.float64) for c, v in sides.items()})
        left = (discounts[0] * s["once"] + discounts[1] * s["twice"] + discounts[2] * s["more"]) / np.maximum(s["n"], 1)
        tables.write_shard(f"{folder}/contexts", shard, {
            "key": s["key"], "n": tables.compact(s["n"]), "left": left.astype(np.float32), "follows": tables.compact(s["follows"])})
        return pa.table({c: [v] for c, v in zip(SUMS, _sums(s["follows"][s["follows"] > 0]))})

    sides = merged.where("shard is not null").select("shard", *SIDES)
    written = tables.build(sides, SIDES, contexts, sums_schema, 1 << bits).agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in SUMS)).first()
    total, keys, *seen = written
    lower = _discounts(np.array(seen))
    discounted = lower[0] * seen[0] + lower[1] * seen[1] + lower[2] * (keys - seen[0] - seen[1])
    words = sums.get("words", nothing)
    return LanguageModel(folder, bits, int(words[0]), int(words[1]), discounts, lower, int(total), discounted / total if total else 1.0)


def score(texts: DataFrame, model: LanguageModel, text: str = "text", keep: list[str | Column] = ()) -> DataFrame:
    """Per text: ``n_tokens``, ``n_known``, ``base_score`` (add-one word model) and ``score``, both log10.

    ``keep`` names columns to carry along.
    """
    source = texts.select(F.col(text).alias("_scored_text"), *keep)
    schema = source.drop("_scored_text").schema.add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    words, pairs, contexts = (tables.HashTable(f"{model.folder}/{x}", model.bits) for x in ("words", "pairs", "contexts"))
    d = np.array([0, *model.discounts])
    d_low = np.array([0, *model.lower_discounts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, tokens, before, first in _tokens(batch.column(0)):
                seen = words.values(tokens, {"n": 0})["n"].astype(float)
                base = np.log10((seen + 1) / (model.train_tokens + model.distinct + 1))
                follows = contexts.values(mix(_short(tokens)), {"follows": 0})["follows"].astype(float)
                low = np.maximum(follows - d_low[np.minimum(follows, 3).astype(int)], 0) / max(model.distinct_pairs, 1)
                low += model.lower_left / (model.distinct + 1)
                context = contexts.values(mix(_short(before)), {"n": 0, "left": 1.0})
                known = context["n"] > 0
                n = pairs.values(_pairs(before, tokens), {"n": 0})["n"].astype(float)
                high = np.maximum(n - d[np.minimum(n, 3).astype(int)], 0) / np.maximum(context["n"], 1)
                p = np.log10(np.where(known, high + context["left"] * low, low))
                part = batch.slice(rows[0], rows[1] - rows[0])
                sums = [np.diff(np.append(first, len(tokens))), np.add.reduceat((seen > 0).astype(np.int64), first), np.add.reduceat(base, first), np.add.reduceat(p, first)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *map(pa.array, sums)], schema.names)

    return source.mapInArrow(run, schema)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, scored by a model that has not seen one in seven of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = train(docs.where(~held_out))
    scores = score(docs, model, keep=["doc_id", held_out.alias("held_out")])
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
