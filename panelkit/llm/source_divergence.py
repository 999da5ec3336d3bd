"""Audits how the vocabulary of each source differs from that of other sources, and of its whole language.

Terms are counted as packed numbers. A term of at most 8 bytes is one 64-bit number and one of at most 16 is two;
tasks sort them by radix and count runs of equal ones. Longer terms go to buckets by their length and are sorted
there as bytes. Spark adds up what the tasks have counted, and everything after that is done on counts.

For every language, terms in at least ``least_docs`` of its documents are kept. A term's share in a group of
documents is p = 1 + floor(10**9 * (count + 1) / (N + V)), with N occurrences of all V kept terms there. The
divergence of a share p from another share q is floor((p - q)**2 / q). All of this is exact integer arithmetic.

Null texts, languages and sources count as ''. Rows are documents, also when they repeat. Groups without terms are
compared like all others. An empty table gives an empty report. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.words import read_words
from panelkit.session import job_dir

#: All ASCII characters but letters part terms; bytes beyond ASCII belong to them.
NOT_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
#: Terms that a task counts at a time.
GATHER = 1 << 21
#: Sources whose comparisons with all others a task adds up at a time.
SOURCES = 1024
#: Terms that are compared in one task.
TERMS = 1 << 14


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """Order that sorts by the unsigned columns, the first counting most; equal rows keep their order."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        for shift in range(0, 8 * column.itemsize, 16):
            digit = (column >> column.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]  # numpy sorts 16-bit numbers by radix
    return order


def _eight_bytes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The first ``length`` bytes from each start as one number, zeros behind them; data ends in 8 spare bytes."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[start].astype(np.uint64)
    spare = (8 * (8 - np.clip(length, 0, 8))).astype(np.uint64)
    return np.where(length > 0, words >> np.minimum(spare, 63) << np.minimum(spare, 63), 0).astype(np.uint64)


def _count_runs(keys: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row of each distinct key, how often it comes, and in how many documents; doc ascends."""
    order = radix_order(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = np.flatnonzero(new)
    new[1:] |= doc[order[1:]] != doc[order[:-1]]
    size = np.diff(np.append(first, len(order)))
    return order[first], size, np.add.reduceat(new, first, dtype=np.int64) if len(first) else size


def _strings(packed: np.ndarray) -> pa.Array:
    """Terms from their packed numbers, one row each; terms hold no zero byte."""
    letters = packed.astype(">u8").view(np.uint8).reshape(len(packed), -1)
    offsets = np.append(0, np.cumsum((letters != 0).sum(1))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(packed), [None, pa.py_buffer(offsets), pa.py_buffer(letters[letters != 0])]).cast(pa.string())


class _Terms:
    """Terms gathered in packed form, with the group and document of each."""

    def __init__(self):
        self.size = self.docs = 0
        self.parts: dict[int, list[tuple[np.ndarray, ...]]] = {}  # by length: 1 or 2 words, or bytes of a bucket

    def add(self, column: pa.Array, group: np.ndarray) -> None:
        for words in read_words(column, lower=True, separators=NOT_LETTER):
            text = words.text_of_word()
            owner, doc = group[words.rows[0] + text].astype(np.uint32), text + self.docs
            data, length = np.append(words.data, np.zeros(8, np.uint8)), words.end - words.start
            for width, least in ((1, 1), (2, 9)):
                at = np.flatnonzero((length >= least) & (length <= 8 * width))
                packed = [_eight_bytes(data, words.start[at] + 8 * i, length[at] - 8 * i) for i in range(width)]
                self.parts.setdefault(width, []).append((owner[at], doc[at], *packed))
            long = np.flatnonzero(length > 16)
            bucket = 1 << np.ceil(np.log2(length[long])).astype(int)
            for size in np.unique(bucket).tolist():
                at = long[bucket == size]
                terms = np.array([data[a:b].tobytes() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())], f"S{size}")
                self.parts.setdefault(size, []).append((owner[at], doc[at], terms))
            self.size += len(length) + int(length[long].sum()) // 8
            self.docs += len(words.first) - 1

    def counted(self) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
        """Groups, terms, occurrences and documents of all distinct terms so far; then starts anew."""
        for width, parts in self.parts.items():
            group, doc, *packed = (np.concatenate(c) for c in zip(*parts))
            if width <= 2:
                at, n, docs = _count_runs([group, *packed], doc)
                yield group[at], _strings(np.stack([p[at] for p in packed], axis=1)), n, docs
            else:
                terms, number = np.unique(packed[0], return_inverse=True)
                at, n, docs = _count_runs([group, number.astype(np.uint32)], doc)
                yield group[at], pa.array(terms[number[at]].tolist(), pa.binary()).cast(pa.string()), n, docs
        self.__init__()


def count_terms(docs: DataFrame) -> DataFrame:
    """docs: lang, source and text, none null. Returns lang, source, term, n (occurrences) and docs (documents)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[tuple[str, str], int] = {}
        terms = _Terms()

        def hand_on() -> Iterator[pa.RecordBatch]:
            lang, source = (pa.array(c, pa.string()) for c in zip(*places))
            for group, term, n, documents in terms.counted():
                group = pa.array(group)
                yield pa.RecordBatch.from_arrays([lang.take(group), source.take(group), term, pa.array(n), pa.array(documents)], names)

        for batch in batches:
            names_of = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            group = np.array([places.setdefault(g, len(places)) for g in names_of], np.int64)
            for at in range(0, len(batch), 1024):
                terms.add(batch.column("text").slice(at, 1024), group[at : at + 1024])
                if terms.size >= gather:
                    yield from hand_on()
        if terms.size:
            yield from hand_on()

    names, gather = ["lang", "source", "term", "n", "docs"], GATHER
    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    # Tasks have added up their own counts; with a term's sources in one place, no later step moves them again.
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10**9 * (count + 1) / (total + terms)); decimals hold what 64 bits can't."""
    whole = lambda c: c.cast("decimal(19,0)")
    return 1 + F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * whole(count + 1), whole(total + terms))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(shares: DataFrame, absent: dict[str, np.ndarray]) -> DataFrame:
    """Divergences between the sources of a language, summed over its terms: lang, place, other (place) and value.

    shares: lang with its numbers of ``terms`` and ``sources``, term, place of a source among these, and share p.
    absent: per language and place, the share of a term that the source doesn't have.
    """
    shared, size = shares.sparkSession.sparkContext.broadcast(absent), SOURCES

    def add_up(table: pa.Table) -> pa.Table:
        lang, block = table["lang"][0].as_py(), table["block"][0].as_py()
        base = shared.value[lang]
        term = table["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(term, kind="stable")
        term, place, share_ = term[order], table["place"].to_numpy()[order], table["p"].to_numpy()[order]
        mine = np.arange(block * size, min((block + 1) * size, len(base)))
        sums = np.zeros((len(mine), len(base)), np.int64)
        step = max(1, (1 << 20) // len(base))
        for at in range(0, int(term[-1]) + 1, step):
            a, b = np.searchsorted(term, [at, at + step])
            p = np.tile(base, (min(step, int(term[-1]) + 1 - at), 1))
            p[term[a:b] - at, place[a:b]] = share_[a:b]
            for row, source in zip(sums, mine):
                apart = p[:, source, None] - p
                row += (apart * apart // p).sum(0)
        i, j = (x.ravel() for x in np.indices(sums.shape))
        return pa.table({"lang": pa.array([lang] * len(i), pa.string()), "place": mine[i], "other": j, "value": sums.ravel()})

    # A part of the terms and a block of sources at a time, so that no language is one task.
    part = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TERMS)).alias("part")
    blocks = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / size).cast("int"))).alias("block")
    sums = shares.select("lang", "term", "place", "p", part, blocks).groupBy("lang", "part", "block").applyInArrow(add_up, "lang string, place long, other long, value long")
    return sums.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = 3, top: int = 200) -> DataFrame:
    """Per language and source: lang, source, part, item, value and rank.

    Part ``pair`` ranks all other sources of the language by how far the source's shares are from theirs, summed over
    all kept terms. Part ``term`` ranks the ``top`` terms that the source uses more than its language does.
    Greater values come first, then items in the order of their UTF-8 bytes.
    """
    spark = docs.sparkSession
    out = job_dir(spark, "source-divergence")
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))])

    of_term = Window.partitionBy("lang", "term")
    counts = count_terms(texts).select(
        "lang", "source", "term", "n", F.sum("docs").over(of_term).alias("in_docs"), F.sum("n").over(of_term).alias("in_lang"),
        (F.min("source").over(of_term) == F.col("source")).alias("is_first"))
    counts.where(F.col("in_docs") >= least_docs).drop("in_docs").write.parquet(f"{out}/terms")
    kept = spark.read.parquet(f"{out}/terms")

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("is_first").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = F.count("*").over(Window.partitionBy("lang"))
    groups.fillna(0).withColumns({"place": place, "sources": sources}).write.parquet(f"{out}/groups")
    groups = spark.read.parquet(f"{out}/groups")

    # The report has a row for every two sources of a language, so one number for each source is little.
    absent: dict[str, list[int]] = {}
    for row in groups.where("terms > 0").orderBy("lang", "place").select("lang", share(F.lit(0), F.col("total"), F.col("terms")).alias("p")).toLocalIterator():
        absent.setdefault(row.lang, []).append(row.p)

    shares = kept.join(groups, ["lang", "source"]).withColumns({
        "p": share(F.col("n"), F.col("total"), F.col("terms")), "q": share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))})
    telling = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))

    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    sums = _pair_sums(shares, {lang: np.array(p, np.int64) for lang, p in absent.items()})
    pairs = groups.join(other, "lang").where("place <> other").join(sums, ["lang", "place", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(telling.withColumn("rank", rank).where(F.col("rank") <= top))


def source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
