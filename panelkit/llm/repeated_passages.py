"""Remove passages that a corpus has had before, word by word.

A window is a run of consecutive words of one text. A word goes if a window that covers it also starts
earlier: in a text with a smaller id, or earlier in the same text. What counts is the corpus as given, not
what is left of it.

Three jobs read the texts; only hashes are shuffled:

1. Each window is represented by one of its phrases, the one with the smallest hash, so that equal windows
   have equal phrases. Phrases that turn up more than once are confirmed in a hash table.
2. Each batch of texts is a shard: its confirmed phrases are compiled into an Aho-Corasick automaton over
   words, and its texts stream through it to locate every occurrence. The windows around them go to a second
   table, which keeps the first place of each.
3. The texts stream through their shard's automaton again; a located window whose first place is elsewhere
   is a repetition, and its words are removed.

Hot passages are reduced within each task before they are shuffled. Null and empty texts have no words and
stay as they are, as do texts shorter than a window. Rows that repeat an id count as one text after another,
in which the places of both are compared by their first word's number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm import hash_tables as tables
from panelkit.llm.words import Words, kept_texts, read_words, span_hashes

WINDOW = 20
PHRASE = 8
#: Keys that a task gathers before it reduces them and hands them on.
GATHER = 1 << 21


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and its text."""
    runs = np.maximum(words.counts() - size + 1, 0)
    text = np.repeat(np.arange(len(runs)), runs)
    return np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[text], text


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _phrase_starts(hashes: np.ndarray, start: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all phrases of the chunk, and where the windows' own phrases start."""
    at = np.arange(len(hashes) - phrase + 1)
    phrases = span_hashes(hashes, at, at + phrase)
    # The place rides in the low half, so that the minimum tells it; ties go to the first place in any window.
    placed = phrases >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    lowest = _smallest(placed, window - phrase + 1)[start].astype(np.uint32)
    return phrases, lowest[tables.first_of_each(lowest)].astype(np.int64)


def _as_text(hashes: np.ndarray) -> str:
    """One character beyond U+FFFF for each word; the windows' own hashes settle chance meetings."""
    return (np.uint32(0x10000) + (hashes >> np.uint64(44)).astype(np.uint32)).tobytes().decode("utf-32-le")


@dataclass
class _Located:
    """Windows around confirmed phrases: first word, text, and two hashes of all their words."""

    start: np.ndarray
    text: np.ndarray
    key: np.ndarray
    check: np.ndarray


def _locate(words: Words, confirmed: tables.HashTable, window: int, phrase: int) -> _Located:
    hashes = words.hashes()
    start, text = _windows(words, window)
    if len(start):
        phrases, sampled = _phrase_starts(hashes, start, window, phrase)
        distinct, at = np.unique(phrases[sampled], return_index=True)
        found = np.concatenate([sampled[:0], *(sampled[at[hit]] for hit, _, _ in confirmed.find(distinct))])
        near = np.zeros(len(hashes) + 1, np.int64)
        if len(found):  # an automaton can't be empty
            letters, automaton = _as_text(hashes), ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for i in found.tolist():
                automaton.add_word(letters[i : i + phrase])
            automaton.make_automaton()
            ends = np.fromiter((end for end, _ in automaton.iter(letters)), np.int64)
            np.add.at(near, np.maximum(ends - window + 1, 0), 1)
            np.add.at(near, ends - phrase + 2, -1)
        inside = np.cumsum(near)[start] > 0
        start, text = start[inside], text[inside]
    return _Located(start, text, span_hashes(hashes, start, start + window), span_hashes(hashes, start, start + window, base=1))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             window: int = WINDOW, phrase: int = PHRASE, keep_text: bool = True) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 and, with ``keep_text``, the kept_text.

    Kept words are joined by one space. The first two jobs run at once, the third with the result.
    """
    spark = docs.sparkSession
    bits, folder = tables.shard_bits(spark), tables.mounted_folder(spark, "repeated-passages")
    confirmed, places = (tables.HashTable(f"{folder}/{x}", bits) for x in ("phrases", "places"))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def phrases_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for words in read_words(batch.column("text")):
                hashes, (start, _) = words.hashes(), _windows(words, window)
                if len(start):
                    phrases, at = _phrase_starts(hashes, start, window, phrase)
                    held.append(phrases[at])
                if sum(map(len, held)) >= GATHER:
                    yield tables.pack(tables.count_keys(np.concatenate(held)), bits)
                    held.clear()
        if held:
            yield tables.pack(tables.count_keys(np.concatenate(held)), bits)

    def confirm(shard: int, counts: tables.Arrays) -> pa.Table:
        counts = tables.sum_by_key({"key": counts["key"], "n": counts["n"].astype(np.uint64)})
        keys = counts["key"][counts["n"] > 1]
        tables.write_shard(confirmed.folder, shard, {"key": keys})
        return pa.table({"n": [len(keys)]})

    counted = {"key": "u8", "n": "u4"}
    tables.build(texts.mapInArrow(phrases_of, tables.packed_schema(counted)), counted, confirm, "n long", 1 << bits).agg(F.sum("n")).collect()

    placed = tables.PLACED

    def located(batch: pa.RecordBatch) -> Iterator[tuple[Words, tables.Arrays, _Located]]:
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for words in read_words(batch.column("text")):
            found = _locate(words, confirmed, window, phrase)
            place = (found.start - words.first[found.text]).astype(np.int32)
            yield words, {"key": found.key, "check": found.check, "doc": docs[words.rows[0] + found.text].astype(np.int64), "place": place}, found

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tables.Arrays] = []

        def reduced() -> pa.RecordBatch:
            first = tables.first_places({c: np.concatenate([h[c] for h in held]) for c in placed})
            held.clear()
            return tables.pack(first, bits)

        for batch in batches:
            for _, windows, _ in located(batch):
                held.append(windows)
                if sum(len(h["key"]) for h in held) >= GATHER // 2:
                    yield reduced()
        if held:
            yield reduced()

    def keep_first(shard: int, windows: tables.Arrays) -> pa.Table:
        first = tables.first_places(windows)
        tables.write_shard(places.folder, shard, first)
        return pa.table({"n": [len(first["key"])]})

    tables.build(texts.mapInArrow(windows_of, tables.packed_schema(placed)), placed, keep_first, "n long", 1 << bits).agg(F.sum("n")).collect()

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, windows, found in located(batch):
                doc, place = tables.where_first(places, windows)
                again = found.start[(doc != windows["doc"]) | (place != windows["place"])]
                covered = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(covered, again, 1)
                np.add.at(covered, again + window, -1)
                gone = np.cumsum(covered)[:-1] > 0
                kept = list(kept_texts(words, gone))
                columns = [batch.column("doc_id")[slice(*words.rows)], pa.array(words.counts()),
                           pa.array(np.diff(np.append(0, np.cumsum(gone))[words.first])),
                           pa.array([hashlib.sha256(x).hexdigest() for x in kept])]
                columns += [pa.array([x.decode("utf-8", "replace") for x in kept], pa.string())] if keep_text else []
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text
    names = [c.split()[0] for c in schema.split(", ")]
    return texts.mapInArrow(removed, schema)


def deduplicated_passages(spark, data_dir: str) -> DataFrame:
    """Every document of the corpus without the passages of 20 or more words that came before."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), keep_text=False)
