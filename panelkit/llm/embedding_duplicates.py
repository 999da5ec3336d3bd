"""Groups embeddings whose cosine similarity reaches a limit, searched by product quantisation.

Vectors are scaled to length 1, so that a cosine of at least c means a distance of at most r = sqrt(2 - 2 c).

1. Coarse lists: every vector belongs to the nearest of some centres. Its offset from the centre is cut into pieces
   of ``PIECE`` components, each replaced by the nearest of 256 code words, and the error of this is noted.
2. Sufficient probes: a vector visits every other list of which some point may lie within r of it, that is where the
   plane midway between the two centres is no further than r. Of two lists, one visits the other.
3. A list's members meet in blocks of bounded size. Tables of distances between a vector's pieces and the code words
   give its distance from each coded vector. A pair stays if that is at most r plus the coded vector's error.
4. The exact cosine in double precision decides about the pairs that stay.

By the triangle inequality no step loses a pair, so all links are found. Tasks return numbers of links and a tree
of links per group, never the pairs. Equal vectors are searched once and counted.

Centres and code words are fitted on at most ``SAMPLE`` vectors, drawn by a hash of their ids; all vectors are
coded and searched. What they are fitted on changes the speed, not the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.session import job_dir

#: Vectors that centres and code words are fitted on.
SAMPLE = 16_384
#: Vectors a list should have, and the largest number of lists.
LIST, LISTS = 4096, 1024
#: Members of one block of a list; two blocks meet in a task.
BLOCK = 8192
#: Components of a piece.
PIECE = 4
#: Allowance for rounding in the distances that only choose what is compared exactly.
SLACK = 1e-4


def unit_rows(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors as rows of length 1, filled up with zeros to ``length`` components."""
    values, sizes = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), length))
    rows[np.arange(length) < sizes[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers would leave double's range
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows from all centres."""
    return np.maximum((rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1), 0)


def _centres(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spread rows."""
    centres = rows[np.linspace(0, len(rows) - 1, k).astype(int)]
    for _ in range(rounds):
        nearest = _distances(rows, centres).argmin(1)
        size = np.bincount(nearest, minlength=k)
        total = np.stack([np.bincount(nearest, column, minlength=k) for column in rows.T], axis=1)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    """Centres of the coarse lists, and code words of every piece of the offsets from them."""

    centres: np.ndarray  #: lists by components
    words: np.ndarray  #: pieces by code words by components of a piece

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> Quantiser:
        centres = _centres(rows, min(lists, len(rows)))
        offsets = cls(centres, np.zeros(0)).pieces(rows, _distances(rows, centres).argmin(1))
        return cls(centres, np.stack([_centres(offsets[:, i], min(256, len(rows))) for i in range(offsets.shape[1])]))

    def pieces(self, rows: np.ndarray, of: np.ndarray | int) -> np.ndarray:
        """Offsets of the rows from the centres ``of``, cut into pieces."""
        return (rows - self.centres[of]).reshape(len(rows), -1, PIECE)

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each row's list, its codes, their error, and its distance from the border of every list."""
        far = _distances(rows, self.centres)
        own = far.argmin(1)
        pieces = self.pieces(rows, own)
        codes = np.stack([_distances(pieces[:, i], w).argmin(1) for i, w in enumerate(self.words)], axis=1)
        error = np.sqrt(((pieces - self.words[np.arange(len(self.words)), codes]) ** 2).sum((1, 2)))
        apart = 2 * np.sqrt(_distances(self.centres, self.centres))[own]
        with np.errstate(divide="ignore", invalid="ignore"):
            border = np.nan_to_num((far - far[np.arange(len(rows)), own][:, None]) / apart, nan=0, posinf=0)
        return own, codes.astype(np.uint8), error, border

    def tables(self, rows: np.ndarray, own: int) -> np.ndarray:
        """Squared distances between the pieces of rows, seen from one centre, and all code words."""
        pieces = self.pieces(rows, own)
        return np.stack([_distances(pieces[:, i], w) for i, w in enumerate(self.words)]).astype(np.float32)


class _Groups:
    """Groups of linked rows, each named by its smallest row."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            differ = x != y
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


@dataclass
class _Members:
    """Members of one list that meet in a task: its own vectors, and visitors from other lists."""

    rows: np.ndarray  #: of length 1
    copies: np.ndarray
    own: np.ndarray  #: whether the vector belongs to the list
    block: np.ndarray
    codes: np.ndarray
    error: np.ndarray


def _link(quantiser: Quantiser, place: int, least: float, m: _Members, asks: np.ndarray, answers: np.ndarray,
          links: np.ndarray, groups: _Groups) -> None:
    """Add the links between the members ``asks`` and the list's own ``answers`` to links and groups."""
    reach = (np.sqrt(2 - 2 * least) + m.error[answers] + SLACK).astype(np.float32) ** 2
    codes = m.codes[answers].T.copy()
    for at in range(0, len(asks), 256):
        asking = asks[at : at + 256]
        far = np.zeros((len(asking), len(answers)), np.float32)
        for table, code in zip(quantiser.tables(m.rows[asking], place), codes):
            far += table[:, code]
        some, other = np.nonzero(far <= reach)
        for part in range(0, len(some), 1 << 16):
            x, y = asking[some[part : part + (1 << 16)]], answers[other[part : part + (1 << 16)]]
            new = (x < y) | ~m.own[x] | (m.block[x] != m.block[y])  # two own vectors of one block meet twice
            x, y = x[new], y[new]
            near = np.einsum("ij,ij->i", m.rows[x], m.rows[y]) >= least
            x, y = x[near], y[near]
            np.add.at(links, x, m.copies[y])
            np.add.at(links, y, m.copies[x])
            groups.link(x, y)


def link_similar(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vectors: ``id`` long, ``class`` of any type and ``vector``, an array of numbers. Returns per row id, n_links and
    component_id, the smallest id that links lead to.

    Only rows of one class are compared. n_links counts the other rows with a cosine of at least ``cosine``.
    Null, empty and zero vectors, those with null or non-finite components and rows without a class link with
    nothing; so do vectors of different lengths. Rows that repeat an id count as vectors of their own, and share a
    component. A row without an id takes no part; it has no links and no component. An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    out = job_dir(spark, "embedding-duplicates")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    takes_part = F.coalesce(sound & F.col("class").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    # Two hashes stand for a vector, so that rows find their copies without moving vectors again.
    marks = [F.when(takes_part, F.xxhash64(F.lit(seed), "class", "vector")).alias(f"mark{seed}") for seed in (1, 2)]
    rows = vectors.select("id", "class", "vector", *marks)
    rows.where("mark1 is not null").groupBy("mark1", "mark2").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("class").alias("class"), F.first("vector").alias("vector"),
    ).write.parquet(f"{out}/distinct")
    distinct = spark.read.parquet(f"{out}/distinct")
    groups = distinct.select("mark1", "mark2", F.col("id").alias("first"), "copies")

    count, length = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if count:
        length = -(-length // PIECE) * PIECE
        sample = distinct.select("vector").orderBy(F.xxhash64("mark1"), "mark1").limit(SAMPLE).toArrow()["vector"].combine_chunks()
        quantiser = Quantiser.fit(unit_rows(sample, length), min(-(-count // LIST), LISTS))
        found = _links_of(distinct, quantiser, length, cosine, out)
        links = found.groupBy("node", "mark").agg(F.sum("links").alias("links"))
        components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
        groups = groups.join(links, (F.col("first") == F.col("node")) & (F.col("mark1") == F.col("mark")), "left").drop("node", "mark")
        groups = groups.join(components, F.col("first") == F.col("node"), "left").drop("node")
    else:
        groups = groups.withColumns({"links": F.lit(0), "component": F.lit(None)})
    return rows.select("id", "mark1", "mark2").join(groups, ["mark1", "mark2"], "left").select(
        "id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "first", "id").cast("long").alias("component_id"))


def _block_pairs(members: Column, mark: Column) -> Column:
    """The pairs of blocks in which a member of a list meets the others: structs of two blocks, the smaller first."""
    blocks = F.ceil(members / BLOCK).cast("int")
    own = F.pmod(mark, blocks).cast("int")
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(F.least(i, own).alias("low"), F.greatest(i, own).alias("high"), own.alias("own")))


def _links_of(distinct: DataFrame, quantiser: Quantiser, length: int, cosine: float, out: str) -> DataFrame:
    """Per compared vector that has links: node, links found there, and root, a vector of the same group."""
    spark = distinct.sparkSession
    shared = spark.sparkContext.broadcast(quantiser)
    reach = np.sqrt(2 - 2 * cosine) + SLACK

    def encode(batches):
        lists = len(shared.value.centres)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                own, codes, error, border = shared.value.encode(unit_rows(part.column("vector"), length))
                # Of lists i < j, i visits j if i + j is even, else j visits i: every list has about as many visitors.
                other = np.arange(lists)
                visits = (border <= reach) & (((other > own[:, None]) ^ ((other + own[:, None]) % 2 == 1)) | (other == own[:, None]))
                edges = np.append(0, np.cumsum(visits.sum(1))).astype(np.int32)
                columns = {"list": pa.array(own.astype(np.int32)), "visits": pa.ListArray.from_arrays(edges, np.nonzero(visits)[1].astype(np.int32)),
                           "codes": pa.array([c.tobytes() for c in codes], pa.binary()), "error": pa.array(error)}
                yield pa.RecordBatch.from_arrays([*part.columns, *columns.values()], [*part.schema.names, *columns])

    coded = distinct.select("id", "class", "vector", "copies", F.col("mark1").alias("mark"))
    kind = {f.name: f.dataType.simpleString() for f in coded.schema}
    schema = ", ".join(f"`{n}` {t}" for n, t in kind.items())
    coded.mapInArrow(encode, f"{schema}, list int, visits array<int>, codes binary, error double").write.parquet(f"{out}/coded")
    coded = spark.read.parquet(f"{out}/coded")

    meeting = F.explode("visits").alias("place")
    # Vectors of other lengths are of another class.
    key = ["class", "length", "place"]
    sizes = coded.select("class", F.size("vector").alias("length"), meeting).groupBy(*key).agg(F.count("*").alias("members"))
    members = coded.select("id", "class", "vector", "copies", "mark", "list", "codes", "error", F.size("vector").alias("length"), meeting)
    members = members.join(sizes.where("members > 1"), key).withColumn("pair", F.explode(_block_pairs(F.col("members"), F.col("mark"))))

    def compare(table: pa.Table) -> pa.Table:
        place, low, high = (table[c][0].as_py() for c in ("place", "low", "high"))
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(len(table), -1)
        m = _Members(unit_rows(table["vector"].combine_chunks(), length), table["copies"].to_numpy(),
                     table["list"].to_numpy() == place, table["own"].to_numpy(), codes, table["error"].to_numpy())
        links, groups = np.zeros(len(table), np.int64), _Groups(len(table))
        _link(shared.value, place, cosine, m, np.flatnonzero(m.block == low), np.flatnonzero((m.block == high) & m.own), links, groups)
        if low < high:
            _link(shared.value, place, cosine, m, np.flatnonzero((m.block == high) & ~m.own), np.flatnonzero((m.block == low) & m.own), links, groups)
        linked, ids = np.flatnonzero(links), table["id"].to_numpy()
        return pa.table({"node": ids[linked], "mark": table["mark"].to_numpy()[linked], "links": links[linked], "root": ids[groups.root[linked]]})

    meet = members.select(*key, "pair.low", "pair.high", "pair.own", "id", "mark", "vector", "copies", "list", "codes", "error")
    meet.groupBy(*key, "low", "high").applyInArrow(compare, "node long, mark long, links long, root long").write.parquet(f"{out}/links")
    return spark.read.parquet(f"{out}/links")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with the groups that a cosine of 0.98 within their label forms; the first of each group is kept."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = link_similar(table.select(F.col("vec_id").alias("id"), F.col("label").alias("class"), F.col("embedding").alias("vector")))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
