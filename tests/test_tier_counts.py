"""Silhouettes of tiers against a worked case and a comparison of all pairs, and k-means of many groups at once."""

from __future__ import annotations

from collections import defaultdict

import pytest

from panelkit.operators import kmeans
from panelkit.operators.kmeans import LITERAL_GROUPS, lloyd
from panelkit.operators.silhouette import silhouettes
from panelkit.plans import tiers


def _by_pairs(points):
    """Silhouette from the distances of all pairs; points are (value, tier)."""
    scores = []
    for i, (x, own) in enumerate(points):
        distances = defaultdict(list)
        for j, (y, tier) in enumerate(points):
            if i != j:
                distances[tier].append(abs(x - y))
        mean = {t: sum(d) / len(d) for t, d in distances.items()}
        a, b = mean.pop(own, None), min(mean.values(), default=None)
        if b is None:
            return None
        scores.append(0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_silhouette_worked_case(spark):
    rows = [("a", 0.0, 0), ("a", 1.0, 0), ("a", 10.0, 1), ("b", 5.0, 2), ("b", 5.0, 2)]
    got = {r.g: (r.n_tiers, r.silhouette) for r in silhouettes(spark.createDataFrame(rows, "g string, v double, cluster int"), "v", ["g"]).collect()}
    assert got == {"a": (2, pytest.approx((0.9 + 8 / 9) / 3)), "b": (1, None)}


def test_choice_equals_comparing_all_pairs(spark, sf0001):
    judged = {(r.indicator_code, r.k): r for r in tiers.tier_count_choice(spark, sf0001, [3, 2, 3]).collect()}
    best = defaultdict(dict)
    for k in (2, 3):
        groups = defaultdict(list)
        for r in tiers.cluster_all_indicators(spark, sf0001, k).collect():
            groups[r.indicator_code].append((r.scaled_value, r.cluster))
        assert {code for code, _ in judged} == set(groups)
        for code, points in groups.items():
            row, want = judged[code, k], _by_pairs(points)
            assert row.n_tiers == len({t for _, t in points})
            assert row.silhouette == (None if want is None else pytest.approx(want, abs=1e-9))
            if want is not None:
                best[code][k] = round(want, 6)
    for (code, k), row in judged.items():
        assert row.best == (bool(best[code]) and k == min(best[code], key=lambda c: (-best[code][c], c)))


def test_many_groups_are_clustered_like_each_alone(spark):
    points = [(f"g{g}", i, [float((i * (g + 3)) % 17), float(i % (g + 2))]) for g in range(LITERAL_GROUPS + 2) for i in range(40)]
    rows = spark.createDataFrame(points, "g string, id int, features array<double>").repartition(3)
    start = {(f"g{g}",): [[float(j), 2.0 * j] for j in range(2 + g % 3)] for g in range(LITERAL_GROUPS + 2)}
    together = lloyd(rows, ["g"], dim=2, k=4, carry=["id"], start=start)
    for group in start:
        alone = lloyd(rows.where(rows.g == group[0]), ["g"], dim=2, k=4, carry=["id"], start={group: start[group]})
        assert {(r.id, r.cluster) for r in alone.labelled.collect()} == {(r.id, r.cluster) for r in together.labelled.where(rows.g == group[0]).collect()}
        assert [x for c in together.centres[group] for x in c] == pytest.approx([x for c in alone.centres[group] for x in c])


def test_rounds_over_many_groups_hand_on_few_rows(spark):
    groups = [(f"g{g}",) for g in range(3)]
    rows = spark.createDataFrame([(g[0], [float(i)]) for g in groups for i in range(1000)], "g string, features array<double>")
    centres = {g: [[0.0], [900.0]] for g in groups}
    moved = kmeans._moved(kmeans._numbered(rows, ["g"], groups), ["g"], 1, 3, set(groups[:2]), centres, None)
    assert sorted((r["g"], r["cluster"], r["_changes"], r["c0"]) for r in moved) == [
        (g, j, n, mean) for g in ("g0", "g1") for j, n, mean in ((0, 451, 225.0), (1, 549, 725.0))]
