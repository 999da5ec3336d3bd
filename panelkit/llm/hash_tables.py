"""Tables of sorted 64-bit hashes in the shared folder, memory-mapped by the tasks that read them.

Tasks pre-aggregate, cut their sorted keys into shards by the highest bits and hand Spark one row of
packed arrays per shard. Spark brings each shard together in one task, which merges it and writes plain
numpy files. Readers map only the shards they look into, so a table may be larger than their memory.

The shared folder (``spark.checkpoint.dir``) must be mounted on every node: a path or a ``file:`` URI.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import job_dir

Arrays = dict[str, np.ndarray]
_opened: dict[tuple[str, int], Arrays] = {}


def mounted_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's tables, as a path that Python opens on every node."""
    where = urlparse(job_dir(spark, job))
    if where.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped tables need spark.checkpoint.dir on a mounted file system, not {where.scheme}:")
    return unquote(where.path)


def shard_bits(spark: SparkSession) -> int:
    """Bits that tell shards apart: as many shards as shuffle partitions, or up to twice as many."""
    return max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def packed_schema(columns: dict[str, str]) -> str:
    return "shard int, " + ", ".join(f"{name} binary" for name in columns)


def pack(arrays: Arrays, bits: int) -> pa.RecordBatch:
    """One row per shard from arrays sorted by their uint64 column ``key``."""
    edges = np.searchsorted(arrays["key"], np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.append(edges, len(arrays["key"]))
    full = np.flatnonzero(np.diff(edges))
    columns = [pa.array(full, pa.int32())]
    columns += [pa.array([a[edges[i] : edges[i + 1]].tobytes() for i in full], pa.binary()) for a in arrays.values()]
    return pa.RecordBatch.from_arrays(columns, ["shard", *arrays])


def unpack(table: pa.Table, columns: dict[str, str]) -> Arrays:
    return {c: np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in columns.items()}


def first_of_each(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)


def count_keys(keys: np.ndarray) -> Arrays:
    """Distinct keys in order, with their counts ``n``."""
    keys = np.sort(keys)
    at = first_of_each(keys)
    return {"key": keys[at], "n": np.diff(np.append(at, len(keys))).astype(np.uint32)}


def sum_by_key(arrays: Arrays) -> Arrays:
    """Distinct values of ``key`` in order, and every other column summed over them."""
    order = np.argsort(arrays["key"])
    keys = arrays["key"][order]
    at = first_of_each(keys)
    return {"key": keys[at]} | {c: np.add.reduceat(v[order], at, dtype=v.dtype) if len(at) else v[:0] for c, v in arrays.items() if c != "key"}


def compact(counts: np.ndarray) -> np.ndarray:
    """Counts in 32 bits where they fit, else in 64."""
    return counts.astype(np.uint32 if counts.max(initial=0) < 1 << 32 else np.uint64)


def write_shard(folder: str, shard: int, arrays: Arrays) -> None:
    """Write a shard's files whole or not at all, so that a repeated task does no harm."""
    os.makedirs(folder, exist_ok=True)
    for name, values in arrays.items():
        path = f"{folder}/{shard}.{name}.npy"
        with open(own := f"{path}.{uuid.uuid4().hex}", "wb") as out:
            np.save(out, values)
        os.replace(own, path)


def build(packed: DataFrame, columns: dict[str, str], merge: Callable[[int, Arrays], pa.Table], schema: str, shards: int = 0) -> DataFrame:
    """Bring each shard together and hand its arrays to ``merge``, which writes it and returns rows of ``schema``.

    With ``shards``, that many shards are merged even if they have no keys. A table then has files for all of its
    shards, and one whose file is missing has been lost.
    """
    if shards:
        nothing = [F.lit(b"").alias(name) for name in columns]
        packed = packed.unionByName(packed.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"), *nothing))

    def one(table: pa.Table) -> pa.Table:
        return merge(table["shard"][0].as_py(), unpack(table, columns))

    return packed.groupBy("shard").applyInArrow(one, schema)


class HashTable:
    """A written table; each shard holds arrays of equal length, sorted by the uint64 array ``key``."""

    def __init__(self, folder: str, bits: int):
        self.folder, self.bits = folder, bits

    def shard(self, i: int) -> Arrays:
        """The shard's arrays; an error if a file is missing, as its keys would count as absent."""
        if (self.folder, i) not in _opened:
            if len(_opened) > 2000:
                _opened.clear()
            _opened[self.folder, i] = {c: np.load(f"{self.folder}/{i}.{c}.npy", mmap_mode="r") for c in self.columns()}
        return _opened[self.folder, i]

    def columns(self) -> list[str]:
        if not hasattr(self, "_columns"):
            self._columns = sorted({"key"} | {n.split(".")[1] for n in os.listdir(self.folder) if n.endswith(".npy")})
        return self._columns

    def __getstate__(self) -> dict:
        return {"folder": self.folder, "bits": self.bits}

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, Arrays, np.ndarray]]:
        """Per shard that holds any of the sorted keys: their positions in keys, its arrays, their rows."""
        edges = np.searchsorted(keys, np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits))
        edges = np.append(edges, len(keys))
        for i in np.flatnonzero(np.diff(edges)):
            if len((arrays := self.shard(int(i)))["key"]):
                part = keys[edges[i] : edges[i + 1]]
                rows = np.minimum(np.searchsorted(arrays["key"], part), len(arrays["key"]) - 1)
                hit = np.flatnonzero(arrays["key"][rows] == part)
                yield hit + edges[i], arrays, rows[hit]

    def values(self, keys: np.ndarray, missing: dict[str, float]) -> Arrays:
        """The named values of each key, in any order of keys; ``missing`` gives those of absent keys."""
        distinct, back = np.unique(keys, return_inverse=True)
        out = {name: None for name in missing}
        for at, arrays, rows in self.find(distinct):
            for name, default in missing.items():
                if out[name] is None:
                    kind = arrays[name].dtype  # shards may hold counts of different width
                    out[name] = np.full(len(distinct), default, np.int64 if kind.kind == "u" else kind)
                out[name][at] = arrays[name][rows]
        return {n: (np.full(len(distinct), missing[n]) if v is None else v)[back] for n, v in out.items()}


#: Columns of a table of first places: two hashes of a thing, and the document and place where it stands.
PLACED = {"key": "u8", "check": "u8", "doc": "i8", "place": "i4"}


def first_places(a: Arrays) -> Arrays:
    """The smallest (doc, place) of each thing, told apart by both of its hashes."""
    order = np.lexsort((a["place"], a["doc"], a["check"], a["key"]))
    a = {c: v[order] for c, v in a.items()}
    new = np.append(True, (a["key"][1:] != a["key"][:-1]) | (a["check"][1:] != a["check"][:-1]))[: len(order)]
    return {c: v[new] for c, v in a.items()}


def where_first(places: HashTable, things: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Document and place where each thing stands first; all of them must be in the table."""
    distinct, back = np.unique(things["key"], return_inverse=True)
    doc, place = np.zeros(len(back), np.int64), np.zeros(len(back), np.int64)
    shard_of, row_of, shards = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64), []
    for at, arrays, rows in places.find(distinct):
        shard_of[at], row_of[at] = len(shards), rows
        shards.append(arrays)
    for i, arrays in enumerate(shards):
        mine = np.flatnonzero(shard_of[back] == i)
        row = row_of[back[mine]]
        while len(mine):  # more than once only where two things share the first hash
            same = arrays["check"][row] == things["check"][mine]
            doc[mine[same]], place[mine[same]] = arrays["doc"][row[same]], arrays["place"][row[same]]
            mine, row = mine[~same], row[~same] + 1
            mine, row = mine[row < len(arrays["key"])], row[row < len(arrays["key"])]
    return doc, place
