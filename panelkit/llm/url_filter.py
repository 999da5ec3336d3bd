"""Judge urls by many glob patterns at once with a bit-parallel automaton.

All patterns lie side by side in the bits of a few 64-bit words. Each character of a url moves every
pattern's states by one shift and two masks (Shift-And with loops for wildcards), for all urls of a batch
together. Patterns read the canonical url ``.host/path``: ``*`` is any run without a slash, so it stays
in the host or in one folder, and ``**`` is any run.

A null url, or one without ``://``, has an empty host and path; no rule fits it and it is allowed unless a
pattern matches emptiness.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.words import text_bytes

#: Verdicts by host and path; each holds for the host's subdomains and for paths that begin so. The longest wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Hosts to block where no rule fits: gambling, pharmacy and link spam, adult pages, trackers.
BLOCKED = ("*casino**", "*free-bets**", "*pills**", "*spam**", "*adult**", "*.ads-**", "*.ads.**")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path, both empty where there is none."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


class GlobSet:
    """Glob patterns compiled into masks: state i of a pattern has read its first i characters."""

    def __init__(self, patterns: Sequence[str]):
        parsed = [self._states(p.encode()) for p in patterns]
        first = np.cumsum([0] + [len(loops) for _, loops in parsed])
        self.words = int(first[-1] + 63) // 64
        enter, loop = (np.zeros((256, self.words * 64), bool) for _ in range(2))
        for (letters, loops), at in zip(parsed, first):
            enter[list(letters), np.arange(at + 1, at + 1 + len(letters))] = True
            for i, kind in enumerate(loops):
                loop[:, at + i] = kind > 0
                loop[ord("/"), at + i] = kind > 1
        self.enter, self.loop = self._packed(enter), self._packed(loop)
        self.begin = self._packed(np.isin(np.arange(self.words * 64), first[:-1])[None])[0]
        self.accept = first[1:] - 1

    @staticmethod
    def _states(pattern: bytes) -> tuple[bytes, list[int]]:
        """Letters, and for each state whether it loops: 0 never, 1 but for a slash, 2 always."""
        letters, loops = bytearray(), [0]
        for c in pattern:
            if c == ord("*"):
                loops[-1] = min(2, loops[-1] + 1)
            else:
                letters.append(c)
                loops.append(0)
        return bytes(letters), loops

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def matches(self, urls: pa.Array) -> np.ndarray:
        """Urls by patterns: which match from end to end."""
        data, offsets = text_bytes(urls)
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        start, running = offsets[:-1][order], len(order) - np.searchsorted(np.sort(length), np.arange(1, length.max(initial=0) + 1))
        state = np.tile(self.begin, (len(order), 1))
        for i, n in enumerate(running.tolist()):  # the n urls that still have a character
            letter, old = data[start[:n] + i], state[:n]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.enter[letter] | old & self.loop[letter]
        out = np.empty((len(order), len(self.accept)), bool)
        out[order] = state[:, self.accept // 64] >> (self.accept % 64).astype(np.uint64) & np.uint64(1) > 0
        return out


def judge_urls(urls: DataFrame, url: str = "url", rules: dict[str, str] = RULES, blocked: Sequence[str] = BLOCKED) -> DataFrame:
    """Adds host, path, rule (the longest that fits, else null) and verdict to the other columns of ``urls``."""
    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    host, path = host_and_path(F.col(url))
    added = {"host": host, "path": path}
    kept = [F.col(f"`{c}`") for c in urls.columns if c not in (url, "host", "path", "rule", "verdict")]
    source = urls.select(*kept, *(v.alias(c) for c, v in added.items()), F.concat(F.lit("."), host, path).alias("_canonical"))
    schema = source.drop("_canonical").schema.add("rule", "string").add("verdict", "string")
    verdicts = np.array([*(rules[r] for r in longest_first), "block", "allow"], object)
    names = np.array([*longest_first, None, None], object)
    patterns = [f"*.{r}**" for r in longest_first] + list(blocked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        globs = GlobSet(patterns)
        for batch in batches:
            hits = globs.matches(batch.column("_canonical"))
            by_rule, is_blocked = hits[:, : len(longest_first)], hits[:, len(longest_first) :].any(axis=1)
            choice = np.column_stack([by_rule, is_blocked, np.ones(len(hits), bool)]).argmax(axis=1)
            columns = [*batch.columns[:-1], pa.array(names[choice], pa.string()), pa.array(verdicts[choice], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return source.mapInArrow(run, schema)


def read_patterns(spark: SparkSession, path: str) -> list[str]:
    """Glob patterns from a text file, one a line; empty lines and those that begin with ``#`` don't count."""
    lines = (r["value"].strip() for r in spark.read.text(path).collect())
    return [line for line in lines if line and not line.startswith("#")]


def judged_pages(spark: SparkSession, data_dir: str, patterns_file: str | None = None) -> DataFrame:
    """Verdicts for the urls of all pages; ``patterns_file`` replaces the patterns of hosts to block."""
    blocked = BLOCKED if patterns_file is None else read_patterns(spark, patterns_file)
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), blocked=blocked)
