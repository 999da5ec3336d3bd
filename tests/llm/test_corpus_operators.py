"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import (
    decontamination, language_model, near_duplicates, pseudonyms, repeated_passages, sentence_pieces, shards, top_k,
    toxicity, url_filter,
)
from panelkit.llm.components import connected_components

SCHEMA = "doc_id long, text string, shard string, n long"  # the last two clash with names used inside


def words(text, lower=True):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, repeats within a text, and odd ones."""
    rng = random.Random(5)
    draw = lambda n: [rng.choice("ab cd ef gh ij kl mn op qr st é, ñ. X y Z".split()) + str(rng.randrange(40)) for _ in range(n)]
    passage, base = draw(30), draw(60)
    out = [None, "", " \t\n", "one", "one", "two words", " ".join(base), " ".join(base), " ".join(passage * 3)]
    for _ in range(40):
        near = list(base)
        for _ in range(rng.randrange(4)):
            near[rng.randrange(60)] = "changed" + str(rng.randrange(9))
        out += [" ".join(near), " ".join(draw(rng.randrange(50)) + passage[rng.randrange(12):] + draw(rng.randrange(9)))]
    return list(enumerate(out + [" ".join(draw(30_000))]))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)


def test_repeated_passages(spark, texts):
    seen, want = set(), {}
    for i, text in texts:
        w = words(text, lower=False)
        gone = [False] * len(w)
        for s in range(len(w) - 19):
            if (key := tuple(w[s : s + 20])) in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(key)
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        want[i] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeated_passages(frame(spark, texts)).collect()} == want


def test_similarity_groups(spark, texts):
    sets = {i: {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if (w := words(t)) else set() for i, t in texts}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = near_duplicates.similarity_groups(frame(spark, texts), shingle=4, percent=85).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_lists_longer_than_a_block_lose_no_link(spark, texts, monkeypatch):
    whole = near_duplicates.similarity_groups(frame(spark, texts), shingle=4, percent=85).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    keys, copies = near_duplicates._block_keys(np.full(10, 7, np.uint64), np.arange(10), np.full(10, 10))[::-1]
    meets = collections.defaultdict(set)
    for key, doc in zip(keys.tolist(), copies.tolist()):
        meets[key].add(doc)
    assert all(any({a, b} <= m for m in meets.values()) for a in range(10) for b in range(10))
    assert len(whole) == len(texts)


def test_repeated_rows_are_kept_once(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(0, base), (1, base + " end"), (2, "another text"), (3, None)]
    for docs, want in ((rows * 2, [0, 2, 3]), (rows, [0, 2, 3]), ([*rows, (2, "shares an id only")], [0, 2, 2, 3])):
        kept = corpus_pipeline.drop_near_duplicates(spark, frame(spark, docs), "")
        assert kept.columns == ["doc_id", "text", "shard", "n"] and sorted(r.doc_id for r in kept.collect()) == want


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 90), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {80: 80, 90: 80}


def test_language_model_is_the_defined_one(spark):
    train, other = ["a b a b c", "a B", "b c d e", "c a b d", None, "f f g a b"], ["a b", "", None, "z a q", "c d e f"]
    rows = frame(spark, enumerate(train + other))
    model = language_model.train(rows.where(F.col("doc_id") < len(train)))
    pairs, count = collections.Counter(), collections.Counter()
    for t in train:
        tokens = [*words(t), "</s>"]
        count.update(tokens)
        pairs.update(zip(["<s>", *tokens], tokens))
    follows = collections.Counter(b for _, b in pairs)

    def discounts(counts):
        n = [sum(v == k for v in counts.values()) for k in (1, 2, 3, 4)]
        if min(n) == 0:
            return [0, 0.5, 0.5, 0.5]
        y = n[0] / (n[0] + 2 * n[1])
        return [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.01), k) for k in (1, 2, 3)]

    d, e = discounts(pairs), discounts(follows)

    def chance(a, b):
        low = max(follows[b] - e[min(follows[b], 3)], 0) + sum(e[min(v, 3)] for v in follows.values()) / (len(count) + 1)
        low /= len(pairs)
        mine = [v for (x, _), v in pairs.items() if x == a]
        return (max(pairs[a, b] - d[min(pairs[a, b], 3)], 0) + sum(d[min(v, 3)] for v in mine) * low) / sum(mine) if mine else low

    for a in [*count, "<s>", "z"]:
        assert sum(chance(a, b) for b in count) + chance(a, "never seen") == pytest.approx(1)
    for r in language_model.score(rows, model, keep=["doc_id"]).collect():
        tokens = [*words((train + other)[r.doc_id]), "</s>"]
        assert r.n_tokens == len(tokens) and r.n_known == sum(t in count for t in tokens)
        assert r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["<s>", *tokens], tokens)), abs=1e-5)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (sum(count.values()) + len(count) + 1)) for t in tokens))


def test_benchmark_items_are_found(spark):
    filler = " ".join(f"w{i}" for i in range(3000))
    items = [(0, "Alpha beta, gamma delta epsilon zeta eta theta iota kappa."), (1, "short item"), (2, None), (3, "")]
    docs = [(0, f"{filler} ALPHA beta gamma delta epsilon zeta eta theta iota kappa {filler}"), (1, filler), (2, None), (3, "a short, item"), (4, "")]
    found = decontamination.find_test_items(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 1.0), (3, 1, 1.0)]


def test_benchmark_items_are_found_in_capitals_of_any_alphabet(spark):
    items = [(0, "L'été dernière, où étaient les élèves"), (1, "Große Straße"), (2, "ο σοφός λόγος")]
    docs = [(i, f"x {t.upper()} y") for i, t in items] + [(3, "l'ete derniere, ou etaient les eleves")]
    found = decontamination.find_test_items(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"), shingle=2)
    assert sorted(map(tuple, found.collect())) == [(i, i, 1.0) for i in range(3)]


def test_url_rules_and_globs(spark):
    urls = ["http://A.example.org/es/1", "https://example.org", "x", None, "http://evil.net/a.org/x", "http://spam.net/", "http://u.com/de/?q", "http://notorg/", "ftp://org/?://b.com/fr/"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert [tuple(r)[1:] for r in got.orderBy("page_id").collect()] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("evil.net", "/a.org/x", None, "allow"), ("spam.net", "/", None, "block"), ("u.com", "/de/", "com/de/", "block"), ("notorg", "/", None, "allow"), ("org", "/", "org/", "allow")]


def test_pseudonyms_keep_format_and_links(spark):
    # Invented numbers and addresses.
    rows = [(0, "Call +1 (743) 555-3824 or 743-555-3824, card 4845168114407329"), (1, "4845 1681 1440 7329, not 4845168114407328; 10.0.0.1 on 2020-02-29"), (2, None), (3, "v 2.0 a@b.example.com 999.1.1.1 2021-02-30")]
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(frame(spark, rows), "key").collect()}
    first = re.fullmatch(r"Call \+1 \((\d{3})\) (\d{3}-\d{4}) or (\d{3})-(\d{3}-\d{4}), card (\d{16})", out[0].text)
    assert first[1] == first[3] and first[2] == first[4] and first[5] != "4845168114407329"
    digits = [int(c) for c in reversed(first[5])]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])) % 10 == 0
    assert out[1].text.startswith(" ".join(first[5][i : i + 4] for i in range(0, 16, 4)) + ", not 4845168114407328; ")
    assert (out[2].text, out[2].n_pseudonyms) == (None, None)
    assert re.fullmatch(r"v 2.0 user-[0-9a-f]{16}@mail.invalid 999.1.1.1 2021-02-30", out[3].text)
    assert out[0]["shard"] == "x" and [out[i].n_pseudonyms for i in (0, 1, 3)] == [3, 3, 1]


def test_pieces_are_the_librarys_and_decode_to_the_text(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.default_model())
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "the", "ing", " ", "  ", "\n", "é", "中", "😀", "1999", "...."]) for _ in range(rng.randrange(20))) for _ in range(300)] + ["x" * 5000, "", None]
    encoded = sentence_pieces.encode_pieces(frame(spark, enumerate(texts)), sentence_pieces.default_model())
    for r in sentence_pieces.decode_pieces(encoded.drop("text"), sentence_pieces.default_model()).collect():
        assert r.text == texts[r.doc_id] and r.piece_ids == (None if r.text is None else library.encode(r.text))


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(3)
    rows = [(i, None if i % 50 == 0 else "w " * rng.randrange(1, 80)) for i in range(900)] + [(1000 + i, "the same") for i in range(500)]
    got = shards.deal_into_shards(frame(spark, rows), shards=4).collect()
    by = collections.defaultdict(list)
    for r in got:
        by[r["shard"]].append(r)
    assert len(got) == len(rows) and all(sorted(r.slot for r in s) == list(range(len(s))) for s in by.values())
    sizes = [sum(r["size"] for r in s) for s in by.values()]
    assert max(sizes) <= 1.05 * min(sizes)


def test_top_k_breaks_ties_by_id(spark):
    rows = [(i, [i % 3, -1, 2][: 2 + i % 2]) for i in range(60)] + [(60, None), (61, [])]
    frame_ = spark.createDataFrame(rows, "id long, vector array<long>").repartition(4)
    got = sorted(map(tuple, top_k.exact_top_k(frame_, F.col("id") % 20 == 0, k=5).collect()))
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = [(q, k + 1, i, -s) for q, v in rows if q % 20 == 0 and v is not None
            for k, (s, i) in enumerate(sorted((-dot(v, w), i) for i, w in rows if w is not None and i != q)[:5])]
    assert got == sorted(want)


def test_top_k_ranks_every_query_row_by_itself(spark):
    rows = [(i, [i, 1]) for i in range(30)] + [(100, [1, 2])] * 2 + [(100, [-1, 40])] + [(200, [90, 90])] * 8
    frame_ = spark.createDataFrame(rows, "id long, vector array<long>").coalesce(1)
    got = sorted(map(tuple, top_k.exact_top_k(frame_, F.col("id") >= 100, k=5).collect()))
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = [(q, k + 1, i, -s) for q, v in rows if q >= 100 for k, (s, i) in enumerate(sorted((-dot(v, w), i) for i, w in rows if i != q)[:5])]
    assert got == sorted(want)


def test_toxicity_learns_the_words_and_names_the_sentence(spark):
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice("red blue green tree house river stone cloud".split()) + str(rng.randrange(9)) for _ in range(8)) + "."
    # "vile" and "foul" stand for offensive words.
    rows = [(i, " ".join([plain(), "this is " + rng.choice(["vile", "foul"]) + ".", plain()] if i % 4 == 0 else [plain(), "this is fine.", plain()])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = frame(spark, rows + [(900, None), (901, "")])
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((got[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert re.fullmatch("this is (vile|foul)", got[396].worst_sentence) and got[900].score == got[901].score == 0
    unlearnt = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0)))
    assert unlearnt.where("score > 0").count() == 0


def test_toxicity_knows_new_forms_of_a_word(spark):
    # "vileness" and other forms of "vile" stand for offensive words; each text has a form of its own.
    rows = [(i, f"river {i % 7} stone. " + (f"so vile{i}x here." if i % 3 == 0 else f"so fine{i}x here.")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = frame(spark, rows)
    got = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 200").collect()
    assert len(got) == 100 and all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in got)


def test_empty_tables(spark):
    docs = frame(spark, [(0, "x")]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [x.count() for x in (
        repeated_passages.remove_repeated_passages(docs), near_duplicates.similarity_groups(docs), shards.deal_into_shards(docs),
        language_model.score(docs, language_model.train(docs)), decontamination.find_test_items(docs, items), pseudonyms.pseudonymise(docs, "k"),
        top_k.exact_top_k(spark.createDataFrame([], "id long, vector array<long>"), F.lit(True)))] == [0] * 7
