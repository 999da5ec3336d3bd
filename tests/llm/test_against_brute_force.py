"""Searches, permutations and packing against plain versions of the same, and the whole corpus preparation."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import top_k
from panelkit.llm.decontamination import find_test_items
from panelkit.llm.pseudonyms import feistel
from panelkit.llm.sentence_pieces import decode_pieces, default_model
from panelkit.llm.shards import deal_into_shards
from panelkit.llm.url_filter import GlobSet, judged_pages


def test_globs_match_as_regular_expressions():
    rng = random.Random(3)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(rng.randrange(n)))
    patterns = [draw(["a", "b", "/", ".", "*", "**"], 9) for _ in range(60)]  # several words of masks
    urls = [draw("ab/.", 12) for _ in range(500)] + ["", None, "é" * 300]
    as_regex = [re.compile("".join({"*": "[^/]*"}.get(p, ".*" if p.startswith("**") else re.escape(p)) for p in re.findall(r"\*+|[^*]", g)), re.S) for g in patterns]
    got = GlobSet(patterns).matches(pa.array(urls, pa.string()))
    assert got.tolist() == [[bool(r.fullmatch(u or "")) for r in as_regex] for u in urls]


def test_patterns_come_from_a_file(spark, tmp_path):
    (tmp_path / "patterns.txt").write_text("# made-up patterns\n\n*.bad.net/**\n")
    spark.createDataFrame([(0, "http://x.bad.net/a"), (1, "http://casino.net/")], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = judged_pages(spark, str(tmp_path), str(tmp_path / "patterns.txt"))
    assert {r.page_id: r.verdict for r in got.collect()} == {0: "block", 1: "allow"}


def test_contained_items_are_all_found(spark):
    rng = random.Random(6)
    draw = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = {i: draw(rng.choice([1, 3, 5, 8, 20, 60, 150])) for i in range(80)}
    docs = {}
    for d in range(150):
        words = draw(rng.randrange(300))
        for i in rng.sample(sorted(items), 2):
            part = list(items[i])
            for _ in range(rng.randrange(4)):
                part[rng.randrange(len(part))] = "changed"
            words += part + draw(rng.randrange(50))
        docs[d] = words
    shingles = lambda w, n: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
    want = {}
    for i, item in items.items():
        n = min(5, len(item))
        own = shingles(item, n)
        for d, words in docs.items():
            share = len(own & shingles(words, n)) / len(own)
            if share >= 0.8:
                want[d, i] = pytest.approx(share)
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{name} long, text string")
    got = find_test_items(table(docs, "doc_id").repartition(3), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in got} == want and len(got) == len(want) > 150


@pytest.mark.parametrize("sizes", [(3, 5), (1, 7), (10, 10)])
def test_the_network_permutes_all_pairs(spark, sizes):
    pairs = spark.createDataFrame([(a, b) for a in range(sizes[0]) for b in range(sizes[1])], "a long, b long")
    limits = tuple(F.lit(s).cast("long") for s in sizes)
    out = [tuple(r.p) for r in pairs.select(feistel(F.col("a"), F.col("b"), limits, "key", "test").alias("p")).collect()]
    assert sorted(out) == sorted(map(tuple, pairs.collect()))


def test_copies_share_a_shard_and_all_measures_are_even(spark):
    rng = random.Random(9)
    texts = [f"{i} " + "word " * rng.randrange(1, 60) for i in range(2500)]
    texts += [t for t in texts[:40] for _ in range(rng.randrange(30))] + [None, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    shard = {r.doc_id: r["shard"] for r in deal_into_shards(docs, shards=4).collect()}
    where, totals = collections.defaultdict(set), np.zeros((4, 3))
    for i, text in enumerate(texts):
        where[text or ""].add(shard[i])
        totals[shard[i]] += len(text or "") + 1, len((text or "").split()), 1
    assert len(shard) == len(texts) and all(len(s) == 1 for s in where.values())
    assert (totals.max(axis=0) <= 1.1 * totals.min(axis=0)).all()


def test_queries_of_several_blocks_and_passes(spark, monkeypatch):
    rng = random.Random(2)
    rows = spark.createDataFrame([(i, [rng.randrange(-9, 9) for _ in range(4)]) for i in range(90)], "id long, vector array<long>").repartition(3)
    search = lambda: sorted(map(tuple, top_k.exact_top_k(rows, F.col("id") % 3 == 0, k=4).collect()))
    whole = search()
    monkeypatch.setattr(top_k, "BLOCK", 7)
    assert search() == whole
    monkeypatch.setattr(top_k, "PASS", 50)
    assert search() == whole and len(whole) == 30 * 4


def test_the_corpus_preparation_as_a_whole(spark, tmp_path):
    rng = random.Random(7)
    plain = lambda n=60: " ".join(f"{rng.choice('red blue tree river stone cloud'.split())}{rng.randrange(9)}" for _ in range(n))
    # "vile" stands for an offensive word; the number and the test item are made up.
    item = plain(20)
    rows = {i: f"{plain()}. this is {'vile' if i % 4 == 0 else 'fine'}. {plain()}" for i in range(300)}
    rows |= {1000: (copied := "fine " + plain(100)), 1001: copied, 1002: copied + " end", 1003: f"fine {plain()} {item} {plain()}",
             1004: "fine, call 743-555-3824", 1005: "", 1006: None}
    save = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    save([(i, t, "en") for i, t in rows.items()], "doc_id long, text string, lang string", "documents")
    save([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int", "labels")
    save([(0, item), (1, None)], "item_id long, text string", "benchmark")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns[:3] == ["doc_id", "text", "lang"]
    kept = {r.doc_id: r for r in got.collect()}
    assert set(kept) == {i for i in range(300) if i % 4} | {1000, 1004, 1005, 1006}
    assert re.fullmatch(r"fine, call \d{3}-\d{3}-\d{4}", kept[1004].text) and kept[1004].text != rows[1004]
    assert all(r.text == rows[i] for i, r in kept.items() if i != 1004)
    decoded = decode_pieces(got.drop("text"), default_model())
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: r.text for i, r in kept.items()}
