"""Exact Jaccard join of documents by their word shingles, and the groups that its links form.

The join filters by prefixes. All shingles have one order, rare ones first. Two sets that are similar enough
share at least one of their first few shingles. Most sets that share one are not similar all the same, so each set
has a sketch: for each of some thousand bits, whether an odd number of its shingles fall on it. Sketches differ in no
more bits than their sets do in shingles, which rules nearly all of these pairs out without reading the sets.

1. Shingles that stand out in the corpus are counted; the commonest (at most ``FREQUENT``) go last in the order.
   Documents with equal sets are found by hashes of the sets, and only the first of them goes on.
2. Prefix shingles that more than one document has are kept in a hash table.
3. Documents that share a shingle meet in lists; long lists are cut into blocks that meet pairwise, so that
   no task holds more than a block pair. Sets wait in memory-mapped files, and the lists refer to them.
4. Each distinct list is compared once: sizes and sketches first, then the whole sets of those that may be similar.
   It returns no pairs but a tree of links for each group it finds.

Null texts and texts without words have empty sets and are linked with nothing. Shorter texts than a shingle
are one shingle. The order of rows doesn't matter; rows that repeat an id are one document for the links.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import hash_tables as tables
from panelkit.llm.components import connected_components
from panelkit.llm.words import Words, mix, ngrams, read_words

#: Shingles with counts of their own in the order; all others count as rare.
FREQUENT = 1 << 16
#: Documents in one block of a long list.
BLOCK = 512
GATHER = 1 << 21
#: 64-bit words of a sketch.
SKETCH = 32
#: Members of lists whose sketches are held at once.
HELD = 1 << 16
LISTED = {"key": "u8", "doc": "i8", "file": "i8", "at": "i8", "n": "i4"}


class _Order:
    """The shingles' order: rare ones by hash, then frequent ones by count."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        by_key = np.argsort(keys)
        self.keys = keys[by_key]
        self.rank = np.empty(len(keys), np.uint64)
        self.rank[np.lexsort((self.keys, counts[by_key]))] = np.arange(len(keys), dtype=np.uint64)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Sort keys."""
        place = shingles >> np.uint64(1)
        if len(self.keys):
            row = np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[row] == shingles)
            place[known] = self.rank[row[known]] | np.uint64(1 << 63)
        return place


def _sets(words: Words, size: int, order: _Order | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of the chunk's texts, text by text in order; their texts; set sizes."""
    shingles, text = ngrams(words, words.hashes(), size)
    by = np.argsort(order.of(shingles) if order else shingles)
    by = by[np.argsort(text[by].astype(np.uint16 if len(words.first) < 65536 else np.int64), kind="stable")]
    shingles, text = shingles[by], text[by]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1]))[: len(by)]
    return shingles[new], text[new], np.bincount(text[new], minlength=len(words.first) - 1)


def _set_hashes(shingles: np.ndarray, text: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each non-empty set."""
    first = tables.first_of_each(text)
    sums = [np.add.reduceat(mix(shingles ^ np.uint64(s)), first) if len(first) else shingles[:0] for s in (0, 0x5851F42D4C957F2D)]
    return mix(sums[0] + n[n > 0].astype(np.uint64)), mix(sums[1])


def _in_prefix(text: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """Which shingles are in their set's prefix; similar sets share one of these."""
    overlap = -(-percent * n // 100)  # the least that any partner shares
    return np.arange(len(text)) - (np.cumsum(n) - n)[text] < (n - overlap + 1)[text]


def _with_sketches(shingles: np.ndarray, text: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-empty sets end to end, each after its sketch, and where each text's sketch starts."""
    size = np.where(n > 0, n + SKETCH, 0)
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint64)
    out[np.arange(len(text)) + start[text] - (np.cumsum(n) - n)[text] + SKETCH] = shingles
    bit = shingles % np.uint64(SKETCH * 64)
    np.bitwise_xor.at(out, start[text] + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return out, start


@lru_cache(64)
def _stored(folder: str, file: int) -> np.ndarray:
    return np.memmap(f"{folder}/{file:x}.sets", np.uint64, "r")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = count > 1
    owner, column = owner[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    by = np.argsort(column, kind="stable")
    owner, column = owner[by], column[by]
    for left in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [left, left + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - left] = 1
        out += has @ has.T
    return out


def _sketches(folder: str, members: tables.Arrays) -> np.ndarray:
    out = np.empty((len(members["at"]), SKETCH), np.uint64)
    for file in np.unique(members["file"]).tolist():
        here = np.flatnonzero(members["file"] == file)
        out[here] = _stored(folder, file)[members["at"][here, None] + np.arange(SKETCH)]
    return out


def _may_link(sketches: np.ndarray, n: np.ndarray, stop: np.ndarray, percent: int) -> np.ndarray:
    """Which members have a partner in their list that sizes and sketches don't rule out.

    Members are in order of size within each list, which ends before ``stop``: once a partner is too large for a
    member, all later ones are.
    """
    near, left, step = np.zeros(len(n), bool), np.arange(len(n)), 0
    while len(left):
        step += 1
        left = left[left + step < stop[left]]
        left = left[100 * n[left] >= percent * n[left + step]]
        differ = np.bitwise_count(sketches[left] ^ sketches[left + step]).sum(axis=1, dtype=np.int64)
        close = left[(100 + percent) * differ <= (100 - percent) * (n[left] + n[left + step])]
        near[close] = near[close + step] = True
    return near


def _links(folder: str, members: tables.Arrays, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree of links for every group of similar sets among the members."""
    n, doc = members["n"].astype(np.int64), members["doc"]
    starts = (members["at"] + SKETCH).tolist()
    overlap = _shared([_stored(folder, f)[at : at + k] for f, at, k in zip(members["file"].tolist(), starts, n.tolist())]).astype(np.int64)
    similar = 100 * overlap >= percent * (n[:, None] + n - overlap)
    np.fill_diagonal(similar, True)
    root = np.arange(len(n))
    while True:  # each takes the smallest root among its partners
        lower = np.where(similar, root, len(n)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    linked = np.flatnonzero(root != np.arange(len(n)))
    return doc[linked], doc[root[linked]]


def similarity_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id that links lead to.

    Two documents are linked when at least ``percent`` per cent of all their shingles are in both.
    """
    spark = docs.sparkSession
    bits, folder = tables.shard_bits(spark), tables.mounted_folder(spark, "near-duplicates")
    firsts, posted = tables.HashTable(f"{folder}/sets", bits), tables.HashTable(f"{folder}/shingles", bits)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Words]]:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        for words in read_words(batch.column("text"), lower=True):
            yield ids[slice(*words.rows)], words

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes of the sets (place 0), and shingles that come often here (place: how often)."""
        held, sets = [], []

        def hand_on() -> pa.RecordBatch:
            often = tables.count_keys(np.concatenate(held))
            often = {c: v[often["n"] > max(1, sum(map(len, held)) >> 17)] for c, v in often.items()}
            none = np.zeros(len(often["key"]), np.int64)
            sets.append({"key": often["key"], "check": none.astype(np.uint64), "doc": none, "place": often["n"].astype(np.int32)})
            found = {c: np.concatenate([s[c] for s in sets]) for c in tables.PLACED}
            held.clear(), sets.clear()
            return tables.pack(tables.first_places(found), bits)

        for batch in batches:
            for ids, words in chunks(batch):
                shingles, text, n = _sets(words, shingle)
                key, check = _set_hashes(shingles, text, n)
                held.append(shingles)
                sets.append({"key": key, "check": check | np.uint64(1), "doc": ids[n > 0], "place": np.zeros(len(key), np.int32)})
                if sum(map(len, held)) >= GATHER:
                    yield hand_on()
        if held:
            yield hand_on()

    def settle(shard: int, found: tables.Arrays) -> pa.Table:
        is_set = found["place"] == 0
        tables.write_shard(firsts.folder, shard, tables.first_places({c: v[is_set] for c, v in found.items()}))
        often = tables.sum_by_key({"key": found["key"][~is_set], "n": found["place"][~is_set].astype(np.int64)})
        return pa.table({"shingle": often["key"].view(np.int64), "n": often["n"]})

    surveyed = tables.build(texts.mapInArrow(survey, tables.packed_schema(tables.PLACED)), tables.PLACED, settle, "shingle long, n long", 1 << bits)
    common = np.array(surveyed.orderBy(F.desc("n"), "shingle").limit(FREQUENT).collect(), np.int64).reshape(-1, 2)
    order = spark.sparkContext.broadcast(_Order(common[:, 0].copy().view(np.uint64), common[:, 1]))

    def ordered(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Per chunk: ids, set sizes, first documents with the same sets, and the sets of these."""
        for ids, words in chunks(batch):
            shingles, text, n = _sets(words, shingle, order.value)
            key, check = _set_hashes(shingles, text, n)
            first = ids.copy()
            first[n > 0] = tables.where_first(firsts, {"key": key, "check": check | np.uint64(1)})[0]
            yield ids, n, first, shingles, text, _in_prefix(text, n, percent) & (first == ids)[text]

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for *_, shingles, _, chosen in ordered(batch):
                held.append(shingles[chosen])
                if sum(map(len, held)) >= GATHER:
                    yield tables.pack(tables.count_keys(np.concatenate(held)), bits)
                    held.clear()
        if held:
            yield tables.pack(tables.count_keys(np.concatenate(held)), bits)

    def keep_shared(shard: int, counts: tables.Arrays) -> pa.Table:
        counts = tables.sum_by_key({"key": counts["key"], "n": counts["n"].astype(np.int64)})
        tables.write_shard(posted.folder, shard, {c: v[counts["n"] > 1] for c, v in counts.items()})
        return pa.table({"n": [len(counts["key"])]})

    counted = {"key": "u8", "n": "u4"}
    tables.build(texts.mapInArrow(prefixes, tables.packed_schema(counted)), counted, keep_shared, "n long", 1 << bits).agg(F.sum("n")).collect()

    documents = {"doc_id": "long", "n_shingles": "long", "first": "long"}
    list_schema = tables.packed_schema(LISTED)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document with its set's first owner; and shared prefix shingles with who has them."""
        schema, file, end = [*documents, "shard", *LISTED], uuid.uuid4().int >> 65, 0
        with open(f"{folder}/{file:x}.sets", "wb") as stored:
            for batch in batches:
                for ids, n, first, shingles, text, chosen in ordered(batch):
                    rows = [pa.array(x) for x in (ids, n, first)] + [pa.nulls(len(ids), pa.int32())] + [pa.nulls(len(ids), pa.binary())] * len(LISTED)
                    yield pa.RecordBatch.from_arrays(rows, schema)
                    token, owner = shingles[chosen], text[chosen]
                    many = posted.values(token, {"n": 0})["n"].astype(np.int64)
                    token, owner, many = token[many > 1], owner[many > 1], many[many > 1]
                    if not len(token):
                        continue
                    held = np.isin(text, owner)
                    sets, at = _with_sketches(shingles[held], text[held], np.bincount(text[held], minlength=len(n)))
                    stored.write(sets.data)
                    copy, key = _block_keys(token, ids[owner], many)
                    owner = owner[copy]
                    listed = {"key": key, "doc": ids[owner], "file": np.full(len(key), file), "at": end + at[owner], "n": n[owner].astype(np.int32)}
                    end += len(sets)
                    by = np.argsort(key)
                    packed = tables.pack({c: v[by] for c, v in listed.items()}, bits)
                    yield pa.RecordBatch.from_arrays([pa.nulls(len(packed), pa.int64())] * 3 + packed.columns, schema)

    out = ", ".join(f"{c} {kind}" for c, kind in documents.items())
    texts.mapInArrow(post, f"{out}, {list_schema}").write.parquet(f"file://{folder}/posted")
    written = spark.read.parquet(f"file://{folder}/posted")

    members = list(LISTED)[1:]

    def lists(_: int, a: tables.Arrays) -> pa.Table:
        """Each list once, however many shingles have it."""
        by = np.lexsort((a["doc"], a["key"]))
        a = {c: v[by] for c, v in a.items()}
        edge = np.append(tables.first_of_each(a["key"]), len(a["key"]))
        whose = np.add.reduceat(mix(a["doc"].view(np.uint64)), edge[:-1]) if len(by) else a["key"]
        keep = np.unique(whose, return_index=True)[1]
        keep = keep[np.diff(edge)[keep] > 1]
        spans = list(zip(edge[keep].tolist(), edge[keep + 1].tolist()))
        return pa.table({"members": whose[keep].view(np.int64)} | {c: pa.array([a[c][i:j].tobytes() for i, j in spans], pa.binary()) for c in members})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compared = set()
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            columns = {c: batch.column(c).to_pylist() for c in members}
            size = np.array([len(v) for v in columns["doc"]], np.int64) // 8
            part = np.cumsum(size) // HELD
            for rows in np.split(np.arange(len(size)), np.flatnonzero(np.diff(part)) + 1):
                some = {c: np.frombuffer(b"".join(columns[c][i] for i in rows), LISTED[c]) for c in members}
                which, stop = (np.repeat(x, size[rows]) for x in (np.arange(len(rows)), np.cumsum(size[rows])))
                by = np.lexsort((some["n"], which))
                some = {c: v[by] for c, v in some.items()}
                near = np.flatnonzero(_may_link(_sketches(folder, some), some["n"].astype(np.int64), stop, percent))
                for found in np.split(near, np.flatnonzero(np.diff(which[near])) + 1):
                    if len(found) and (docs := np.sort(some["doc"][found]).tobytes()) not in compared:
                        compared.add(docs)
                        links = _links(folder, {c: v[found] for c, v in some.items()}, percent)
                        a.append(links[0]), b.append(links[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])

    shared = tables.build(written.where("shard is not null").select("shard", *LISTED), LISTED, lists, "members long, " + ", ".join(f"{c} binary" for c in members))
    # Their number is given, since the lists are small for the work that they make.
    links = shared.repartition(1 << bits, "members").dropDuplicates(["members"]).select(*members).mapInArrow(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "first")
    found = written.where("shard is null").select(*documents).join(groups, "first", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def _block_keys(token: np.ndarray, doc: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lists that each posting goes to, and which posting each is.

    A list of more than a block's documents becomes one list for each pair of its blocks.
    """
    blocks = -(-many // BLOCK)
    copy = np.repeat(np.arange(len(token)), blocks)
    other = np.arange(len(copy)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    own = (mix(doc.view(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)[copy]
    pair = np.minimum(own, other) * blocks[copy] + np.maximum(own, other)
    return copy, np.where(blocks[copy] > 1, mix(token[copy] + pair.astype(np.uint64)), token[copy])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the groups that 85 % of common four-word shingles form."""
    return similarity_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=4, percent=85)
