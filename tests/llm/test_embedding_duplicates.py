"""Links between similar vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.llm import embedding_duplicates
from panelkit.llm.embedding_duplicates import link_similar

SCHEMA = "id long, class int, vector array<double>, links long, copies string"  # the last two clash with names used inside


def all_links(rows, least=0.98):
    """Sorted (id, n_links, component_id) of all rows."""
    def unit(k, v):
        sound = k is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        return np.array(v) / max(map(abs, v)) / np.linalg.norm(np.array(v) / max(map(abs, v))) if sound else None

    units = [unit(k, v) for _, k, v in rows]
    near = [[j for j, (_, other, _) in enumerate(rows) if units[i] is not None and units[j] is not None and j != i and other == k
             and len(units[i]) == len(units[j]) and units[i] @ units[j] >= least] for i, (_, k, _) in enumerate(rows)]
    component = [i for i, *_ in rows]
    while True:
        by_id = {}
        for (i, *_), u, c in zip(rows, units, component):
            if u is not None:  # sound rows that repeat an id belong together
                by_id[i] = min(by_id.get(i, c), c)
        lower = [min([c, *(component[j] for j in near[x])] + ([by_id[rows[x][0]]] if units[x] is not None else [])) for x, c in enumerate(component)]
        if lower == component:
            return sorted((i, len(n), c) for (i, *_), n, c in zip(rows, near, component))
        component = lower


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: chains and bundles of similar ones, copies, other lengths and sizes, and odd ones."""
    rng = np.random.default_rng(6)
    rows = []
    for _ in range(12):
        at = rng.normal(size=10)
        for step in range(rng.integers(1, 25)):
            rows.append((int(rng.integers(3)), (at * 10.0 ** rng.integers(-3, 4)).tolist()))
            at = at + rng.normal(size=10) * rng.choice([0.0, 0.05, 0.2])
    rows += [rows[0]] * 40 + [(None, rows[0][1]), (1, None), (1, []), (1, [0.0] * 10), (1, [1.0, None]), (1, [float("nan")] * 10), (1, [float("inf"), 1.0])]
    rows += [(1, [1.0, 2.0]), (1, [1.0, 2.0, 0.0]), (1, [1e200, 2e200]), (1, [3.0])]
    order = rng.permutation(len(rows))
    return [(int(i), *rows[j]) for i, j in enumerate(order)]


@pytest.mark.parametrize("lists, block", [(4096, 8192), (20, 30)])
def test_all_links_are_found(spark, vectors, monkeypatch, lists, block):
    monkeypatch.setattr(embedding_duplicates, "LIST", lists)
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    frame = spark.createDataFrame([(*r, 1, "x") for r in vectors], SCHEMA).repartition(3)
    assert sorted(map(tuple, link_similar(frame).collect())) == all_links(vectors)


def test_repeated_and_missing_ids(spark):
    rows = [(4, 1, [1.0, 0.0]), (4, 1, [1.0, 0.0]), (4, 1, [0.0, 1.0]), (2, 1, [0.0, 2.0]), (9, 1, [1.0, 0.01])]
    frame = spark.createDataFrame([(*r, 1, "x") for r in [*rows, (None, 1, [1.0, 0.0])]], SCHEMA)
    got = [tuple(r) for r in link_similar(frame).collect()]
    assert (None, 0, None) in got and sorted(r for r in got if r[0] is not None) == all_links(rows) == [(2, 1, 2), (4, 1, 2), (4, 2, 2), (4, 2, 2), (9, 2, 2)]
    assert link_similar(frame.where("id > 99")).collect() == []
