"""Sketches rule out pairs of sets that can't be similar, and never a similar pair."""

from __future__ import annotations

import numpy as np

from panelkit.llm import near_duplicates as nd
from panelkit.llm.words import mix


def _near(sets: list[list[int]], percent: int) -> list[bool]:
    """Whether each set of one list has a partner left; the sets are given in order of size."""
    n = np.array([len(s) for s in sets])
    shingles = mix(np.concatenate(sets).astype(np.uint64))
    stored, at = nd._with_sketches(shingles, np.repeat(np.arange(len(n)), n), n)
    return nd._may_link(stored[at[:, None] + np.arange(nd.SKETCH)], n, np.full(len(n), len(n)), percent).tolist()


def test_sets_with_one_common_shingle_are_not_compared_whole():
    assert _near([[0, *range(1000 * i, 1000 * i + 400)] for i in range(1, 8)], 85) == [False] * 7


def test_similar_sets_are_never_ruled_out():
    for size in (1, 7, 20, 400, 5000):
        for percent in (50, 80, 85, 100):
            shared = -(-2 * size * percent // (100 + percent))  # the least that makes two sets of this size similar
            a, b = range(size), [*range(shared), *range(10**6, 10**6 + size - shared)]
            assert _near([list(a), b], percent) == [True, True]
