"""Toxicity of whole texts from their sentences, learnt from labels of whole texts only.

Multiple-instance learning: each sentence gets a probability from the words it has, and a text is toxic unless
all its sentences are harmless (noisy-or). Fitting the labels of texts this way teaches the model which
sentences are to blame, and scoring names them. Beginnings of words count beside the words themselves, so that
forms of a word that no labelled text has are still known by their stem.

The model learns from a sample of at most ``SAMPLE`` labelled texts, drawn by a hash of their ids. All tasks choose
the words that tell toxic texts from others and reduce the texts to these; one task fits the weights. Every text
is scored in full. Null and empty texts have no sentences and score 0. Without labelled
texts of both kinds there is nothing to learn, and every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import hash_tables as tables
from panelkit.llm.hash_tables import first_of_each
from panelkit.llm.words import NOT_ALPHANUMERIC, Words, mix, read_words
from panelkit.session import job_dir

#: Labelled texts to learn from. Words count that so many toxic ones have, and so many times the share of the others.
SAMPLE, LEAST_TEXTS, LIFT = 20_000, 3, 2
STEPS, RATE, DECAY = 400, 0.1, 1e-5
#: Bytes of a word's beginning.
STEM = 4
#: What fitting needs of the texts: see ``fit``.
REDUCED = ["toxic", "plain", "text", "sentence", "word"]
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class ToxicityModel:
    words: np.ndarray  #: hashes of the known words, in order
    weights: np.ndarray
    bias: float


def _sentences(words: Words) -> np.ndarray:
    """The sentence of each word, numbered through the chunk; no sentence crosses texts."""
    ends = np.cumsum(_ENDS[words.data])
    return (ends[words.start] if len(ends) else words.start) + words.text_of_word()


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and of the beginnings of longer ones, and the word that each belongs to."""
    longer = np.flatnonzero(words.end - words.start > STEM)
    stems = mix(words.hashes(words.start[longer], words.start[longer] + STEM))
    return np.concatenate([words.hashes(), stems]), np.concatenate([np.arange(len(words.start)), longer])


def _distinct(sentence: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each sentence's words once."""
    by = np.lexsort((word, sentence))
    sentence, word = sentence[by], word[by]
    new = np.append(True, (sentence[1:] != sentence[:-1]) | (word[1:] != word[:-1]))[: len(by)]
    return sentence[new], word[new]


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _known_words(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each sentence; and pairs of a sentence and a known word (its row) that it has."""
    sentence, (hashes, word_of) = _sentences(words), _features(words)
    new = first_of_each(sentence)
    number = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(sentence))))
    row = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = np.flatnonzero(known[row] == hashes)
    return new, *_distinct(number[word_of[hit]], row[hit])


def fit(n_words: int, toxic: np.ndarray, plain: np.ndarray, text: np.ndarray, sentence: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias.

    toxic: of each text; plain: how many of its sentences have no known word; text: of each other sentence;
    sentence, word: the known words that these have.
    """
    weights, bias = np.zeros(n_words), -5.0
    moments = [np.zeros(n_words + 1) for _ in range(2)]
    for step in range(1, STEPS + 1):
        score = bias + np.bincount(sentence, weights[word], len(text))
        # -log of the chance that no sentence is toxic
        harmless = np.bincount(text, _softplus(score), len(toxic)) + plain * _softplus(bias)
        blame = np.where(toxic, 1 / np.maximum(-np.expm1(-harmless), 1e-9) - 1, -1.0)
        pull = blame[text] / (1 + np.exp(-score))
        of_bias = pull.sum() + blame @ plain / (1 + np.exp(-bias))
        gradient = np.append(np.bincount(word, pull[sentence], n_words), of_bias) / len(toxic)
        gradient[:-1] -= DECAY * weights
        moments = [0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient**2]
        move = RATE * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    return weights, float(bias)


def _telling_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the words that toxic texts have more often than others, in order."""
    bits = tables.shard_bits(texts.sparkSession)
    texts_of = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(texts_of) < 2:
        return np.zeros(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for words in read_words(batch.column("text"), lower=True, separators=NOT_ALPHANUMERIC):
                hashes, word_of = _features(words)
                text, word = _distinct(words.text_of_word()[word_of], hashes)
                toxic = is_toxic[words.rows[0] + text]
                yield tables.pack(tables.sum_by_key({"key": word, "toxic": toxic.astype(np.uint32), "other": (~toxic).astype(np.uint32)}), bits)

    def choose(_: int, counts: tables.Arrays) -> pa.Table:
        counts = tables.sum_by_key(counts)
        often = counts["toxic"] / texts_of[True] >= LIFT * counts["other"] / texts_of[False]
        return pa.table({"word": counts["key"][often & (counts["toxic"] >= LEAST_TEXTS)].view(np.int64)})

    columns = {"key": "u8", "toxic": "u4", "other": "u4"}
    telling = tables.build(texts.mapInArrow(count, tables.packed_schema(columns)), columns, choose, "word long")
    return np.sort(np.array([r.word for r in telling.collect()], np.int64).view(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents; labels that are null or whose document is missing don't count."""
    spark = docs.sparkSession
    drawn = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), (F.col(label).cast("int") == 1).alias("toxic"))
    drawn = drawn.join(docs.select(F.col(doc_id).alias("id")), "id", "left_semi")
    drawn = F.broadcast(drawn.orderBy(F.xxhash64("id"), "id", "toxic").limit(sample))  # ids and labels only
    drawn_texts = job_dir(spark, "toxicity-sample")
    docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).join(drawn, "id").select("text", "toxic").write.parquet(drawn_texts)
    texts = spark.read.parquet(drawn_texts)
    known = _telling_words(texts)
    if not len(known):
        return ToxicityModel(known, np.zeros(0), -np.inf)
    shared = spark.sparkContext.broadcast(known)

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per chunk with all that fitting needs of its texts."""
        for batch in batches:
            is_toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for words in read_words(batch.column("text"), lower=True, separators=NOT_ALPHANUMERIC):
                new, sentence, word = _known_words(words, shared.value)
                telling, sentence = np.unique(sentence, return_inverse=True)
                text_of = words.text_of_word()[new]
                n = len(words.first) - 1
                plain = np.bincount(text_of, minlength=n) - np.bincount(text_of[telling], minlength=n)
                parts = is_toxic[slice(*words.rows)], plain, text_of[telling], sentence, word
                yield pa.RecordBatch.from_arrays([pa.array([p.astype(np.int32).tobytes()]) for p in parts], REDUCED)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = [[] for _ in REDUCED]
        texts = sentences = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                toxic, plain, text, sentence, word = (np.frombuffer(v, np.int32) for v in row)
                for part, values in zip(parts, (toxic == 1, plain, text + texts, sentence + sentences, word)):
                    part.append(values)
                texts, sentences = texts + len(toxic), sentences + len(text)
        weights, bias = fit(len(shared.value), *map(np.concatenate, parts))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([bias])], ["weights", "bias"])

    reduced = texts.mapInArrow(reduce_texts, ", ".join(f"{c} binary" for c in REDUCED))
    fitted = reduced.repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    return ToxicityModel(known, np.frombuffer(fitted.weights), fitted.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score", worst: str = "worst_sentence") -> DataFrame:
    """Adds the score (0 to 1) and the sentence most to blame, where the score is at least a half, else null."""
    source = docs.drop(name, worst).withColumn("_scored_text", F.col(text).cast("string"))
    schema = source.drop("_scored_text").schema.add(name, "double").add(worst, "string")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for words in read_words(batch.column("_scored_text"), lower=True, separators=NOT_ALPHANUMERIC):
                part = batch.slice(words.rows[0], words.rows[1] - words.rows[0])
                score, blamed = np.zeros(len(part)), [None] * len(part)
                if len(words.start) and len(known.words):
                    new, s, w = _known_words(words, known.words)
                    own = known.bias + np.bincount(s, known.weights[w], len(new))
                    text_of = words.text_of_word()[new]
                    score = -np.expm1(-np.bincount(text_of, _softplus(own), len(part)))
                    last = np.append(new[1:], len(words.start)) - 1
                    by = np.lexsort((own, text_of))
                    top = by[np.append(text_of[by][1:] != text_of[by][:-1], True)]
                    for i in top[score[text_of[top]] >= 0.5]:
                        span = words.data[words.start[new[i]] : words.end[last[i]]]
                        blamed[text_of[i]] = span.tobytes().decode("utf-8", "replace")
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(score), pa.array(blamed, pa.string())], schema.names)

    return source.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """One document in five, by its id, is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_sentence")
