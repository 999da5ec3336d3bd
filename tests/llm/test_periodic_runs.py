"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from panelkit.llm.periodic_runs import collapse_runs, find_runs, run_report
from panelkit.llm.words import mix


def every_run(words, least=12):
    """(start, length, period) of all runs, each with its smallest period."""
    out = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, 2 * p):
                out.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted((start, length, p) for (start, length), p in out.items())


@pytest.mark.parametrize("least", [2, 5, 12, 13, 20])
def test_all_runs_of_random_words_are_found(least):
    rng = random.Random(least)
    for _ in range(400):
        n, letters = rng.randrange(90), rng.choice([1, 2, 2, 3, 6])
        words = [rng.randrange(letters) for _ in range(n)]
        if n > 5 and rng.random() < 0.6:
            a = rng.randrange(n)
            p = rng.randrange(1, 1 + max(1, (n - a) // 2))
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
        found = find_runs(mix(np.array(words, np.uint64) + np.uint64(9)), n, least)
        assert sorted(map(tuple, found.tolist())) == sorted(every_run(words, least))


def texts():
    """Made-up texts: none, empty, short, repeating in several ways, and a very long one."""
    rng = random.Random(8)
    some = lambda n: [rng.choice("ab cd é, X x".split()) + str(rng.randrange(50)) for _ in range(n)]
    phrase = some(7)
    return [None, "", " \t\n", "one", "so " * 11, "so\tso\n" * 6, " ".join(some(20) + phrase * 3 + phrase[:4] + some(9)), " ".join((phrase + ["ah"] * 13) * 2),
            " ".join(some(40) * 2), " ".join(some(3000) * 2 + some(60_000) + ["end"] * 4000)]


def test_runs_shrink_to_their_first_period(spark):
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts())]
    # Other columns have the names of results; one row comes twice.
    docs = spark.createDataFrame(rows + rows[6:7], "doc_id long, text string, runs string, start double").repartition(3)
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows) + 1 and sum(r.doc_id == 6 for r in got) == 2
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc_id][1] or "")
        if len(words) > 10_000:
            assert [tuple(x) for x in r.runs] == [(0, 6000, 3000), (66_000, 4000, 1)]
            assert r.collapsed_text.split(" ") == words[:3000] + words[6000:66_001]
            continue
        runs = every_run(words)
        gone = {i for start, length, p in runs for i in range(start + p, start + length)}
        assert [tuple(x) for x in r.runs] == sorted(runs, key=lambda x: (x[0], x[2]))
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 7 + "x " + "c d " * 7), (2, "nothing here"), (3, None)], "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, run_report(docs).collect())) == [
        (1, 2, 0, 14, 2, 7000, digest("0,14,2\n15,14,2\n"), digest("a b x c d")),
        (2, 0, None, None, None, None, digest(""), digest("nothing here")), (3, 0, None, None, None, None, digest(""), digest(""))]
    assert run_report(docs.where("doc_id > 9")).collect() == []
