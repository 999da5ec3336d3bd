"""The audit of sources against plain counting in exact integers."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from panelkit.llm import source_divergence
from panelkit.llm.source_divergence import audit_sources, radix_order


def plain_audit(docs, least=3, top=200):
    counts, in_docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = []
    for lang, seen in in_docs.items():
        kept = [t for t, n in seen.items() if n >= least]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept]

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), collections.Counter()))
        for s, count in sources.items():
            pairs = [(-sum((x - y) ** 2 // y for x, y in zip(p[s], p[o])), o.encode()) for o in sources if o != s]
            terms = [(-((x - y) ** 2 // y), t.encode()) for t, x, y in zip(kept, p[s], q) if count[t] and x > y]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    """Made-up documents of a hot source and several small ones, with terms of 1 to 40 letters and odd rows."""
    rng = random.Random(7)
    letters = "abcdefXYZéñ中😀"
    terms = ["".join(rng.choice(letters) for _ in range(n)) for n in range(1, 41) for _ in range(4)] + ["eightabc", "sixteenlettersab", "sixteenlettersabc", "UP", "up"]
    text = lambda: " ".join(rng.choice(terms[rng.randrange(3) :: 3]) + rng.choice(["", ",", "1", "\x00", "_x"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "de", None]), rng.choice(["hot"] * 5 + ["s1", "s2", "é", None, ""]), text()) for _ in range(150)]
    return rows + [("en", "quiet", None), ("en", "digits", "1 2 3"), ("xx", "a", "once only"), ("xx", "b", ""), ("yy", None, None), ("en", "long", "w" * 70_000 + " up" * 30_000)] + rows[:5]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 1.0) for r in rows], "lang string, source string, text string, term string, n int, place double").repartition(3)


@pytest.mark.parametrize("gather, sources, terms, top", [(1 << 21, 1024, 1 << 14, 200), (50, 2, 7, 5)])
def test_audit_is_exact(spark, docs, monkeypatch, gather, sources, terms, top):
    monkeypatch.setattr(source_divergence, "GATHER", gather)
    monkeypatch.setattr(source_divergence, "SOURCES", sources)
    monkeypatch.setattr(source_divergence, "TERMS", terms)
    assert sorted(map(tuple, audit_sources(frame(spark, docs), top=top).collect())) == plain_audit(docs, top=top)


def test_empty_table(spark, docs):
    assert audit_sources(frame(spark, docs).where("n > 1")).collect() == []


def test_radix_order_is_stable():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 3, 500).astype(np.uint32), rng.integers(0, 2**64, 20, dtype=np.uint64)[rng.integers(0, 20, 500)]
    assert (radix_order([a, b]) == np.lexsort((np.arange(500), b, a))).all()
