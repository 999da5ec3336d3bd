"""Finds stretches of text that repeat themselves word by word, and shortens them to one period.

Squares (a passage and its copy right behind it) are caught by blocks of 2, 4, 8, ... words. Each completed
block lies in wait for its next occurrence, at the distances that blocks of its size are in charge of: a square
of period p holds a whole block of about p / 4 to p / 2 words in its first half, and the same block p words on.
What matches is followed word by word, backwards and forwards, by comparing spans that halve at every step.
Squares that touch with one period merge into a run, which is reported once, with its smallest period.

All blocks of one size advance together over the words of many texts, so the work is a few array operations per
size, and about n log n for a text of n words. Memory is about eight bytes per word and size.

Null texts have no words. Words are what space, tab, line feed, vertical tab, form feed and carriage return leave.
Rows are judged one by one: repeated rows give repeated results, and an empty table an empty one. Only the two
named columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import Words, kept_texts, mix, read_words

RUNS = "array<struct<start:long,length:long,period:long>>"


def _block_sizes(longest: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Block sizes, each with the first and last distance that its blocks watch.

    A run of period p and at least ``least`` words repeats max(p, least - p) words or more at distance p. A block
    of b words lies whole within any 2 * b - 1 of them.
    """
    period = np.arange(1, longest // 2 + 1)
    size = np.log2((np.maximum(period, least - period) + 1) // 2).astype(int)
    for k in np.unique(size):
        watched = period[size == k]
        yield 1 << int(k), int(watched[0]), int(watched[-1])


def _catch(spans: np.ndarray, block: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (by their number) that occur again, and at what distance; spans hashes the block at every word."""
    blocks = (len(spans) - last - 1) // block + 1
    step, = spans.strides
    ahead = np.lib.stride_tricks.as_strided(spans[first:], (blocks, last - first + 1), (step * block, step), writeable=False)
    number, distance = np.nonzero(ahead == spans[: blocks * block : block, None])
    return number, distance + first


def find_runs(words: np.ndarray, longest: int, least: int = 12) -> np.ndarray:
    """All runs of ``words`` (64-bit hashes) as rows (start, length, period), by start and period.

    A run is a stretch of at least ``least`` words and two periods that no neighbouring word extends. ``longest``
    bounds the length of a run.
    """
    sizes = list(_block_sizes(longest, least)) if longest >= least else []
    if not sizes:
        return np.zeros((0, 3), np.int64)
    room = max(block + last for block, _, last in sizes)
    beyond = mix(np.arange(1, room + 1, dtype=np.uint64) ^ np.uint64(0xA5A5A5A5 << 32))  # words that equal no other
    spans = {1: np.concatenate([words, beyond])}
    found = []
    for block, first, last in sizes:
        while (widest := max(spans)) < block:
            half = spans[widest]
            spans[2 * widest] = mix(half[:-widest] * np.uint64(0x9E3779B97F4A7C15) + half[widest:])
        number, period = _catch(spans[block], block, first, last)
        by = np.lexsort((number, period))
        number, period = number[by], period[by]
        begins = np.append(True, (np.diff(number) != 1) | (np.diff(period) != 0))[: len(by)]
        ends = np.append(begins[1:], True)[: len(by)]
        period, start, stop = period[begins], number[begins] * block, (number[ends] + 1) * block
        width = block
        while width := width // 2:  # less than a block is left to compare on either side
            span = spans[width]
            before = np.maximum(start - width, 0)
            start = np.where((start >= width) & (span[before] == span[before + period]), before, start)
            after = np.minimum(stop, len(span) - 1 - period)
            stop = np.where((after == stop) & (span[after] == span[after + period]), stop + width, stop)
        length = stop - start + period
        run = length >= np.maximum(2 * period, least)
        found.append(np.stack([start[run], length[run], period[run]], axis=1))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period give the same stretch again.
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' runs, counted from the chunk's first word, and each run's text."""
    text = words.text_of_word()
    own = mix(words.hashes() + mix(text.astype(np.uint64)))  # words of different texts never match
    runs = find_runs(own, int(words.counts().max(initial=0)), least)
    return runs, text[runs[:, 0]]


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """Per row: doc_id, its ``runs`` in order, and ``collapsed_text``, where each run keeps its first period only.

    Runs are structs of start (number of the first word, from 0), length and period, in words. The kept words
    are joined by one space. ``least`` is the smallest length of a run.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch.column("text")):
                runs, owner = _runs_of_texts(words, least)
                again = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(again, runs[:, 0] + runs[:, 2], 1)
                np.add.at(again, runs[:, 0] + runs[:, 1], -1)
                start, length, period = (pa.array(c) for c in (runs[:, 0] - words.first[owner], runs[:, 1], runs[:, 2]))
                spans = pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"])
                edges = pa.array(np.searchsorted(owner, np.arange(len(words.first))).astype(np.int32))
                kept = pa.array([x.decode() for x in kept_texts(words, np.cumsum(again)[:-1] > 0)], pa.string())
                columns = [batch.column("doc_id")[slice(*words.rows)], pa.ListArray.from_arrays(edges, spans), kept]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed_text"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(collapse, f"doc_id long, runs {RUNS}, collapsed_text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the shortened text.

    Of equally long runs the first counts, then the one with the smaller period. The columns of the longest run
    are null where there is none; exponent_milli is its length in thousandths of its period.
    """
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("*", longest.alias("_longest"), F.array_join(lines, "").alias("_lines"))
    length, start, period = F.col("_longest.length"), -F.col("_longest.start"), -F.col("_longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("_lines", 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
