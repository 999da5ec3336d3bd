"""Spark operators against small pure-Python versions of the same definitions,
on random inputs (Hypothesis). Inputs are made up for the tests."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelkit.operators.kmeans import lloyd
from panelkit.operators.panel import current_panel
from tests.oracle import normalise

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

OBS_SCHEMA = ("country_name string, country_code string, indicator_name string, indicator_code string, "
              "year int, value double, release_tag string, loaded_at timestamp")

observation = st.tuples(
    st.sampled_from(["Aland", "aland ", None]),
    st.sampled_from(["AAA", "BBB", None]),
    st.sampled_from(["Access (%)", "Access (%)  "]),
    st.sampled_from(["X.1", "X.2"]),
    st.sampled_from([2000, 2001, None]),
    st.one_of(st.none(), st.sampled_from([1.0, 2.5, -3.0])),
    st.sampled_from(["R2019-03", "R2019-06", "R2020-03"]),
    st.integers(0, 3).map(lambda d: datetime(2020, 1, 1) + timedelta(days=d)),
)


def _winner_key(row):
    # Ranking fields, nulls lowest: (is-not-null, value) pairs compare like SQL NULLS FIRST.
    return tuple((v is not None, v if v is not None else 0) for v in (row[6], row[7], row[5], row[0], row[2]))


@SETTINGS
@given(st.lists(observation, min_size=0, max_size=40))
def test_current_panel_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    got = normalise(current_panel(df).collect())
    best = {}
    for r in rows:
        if r[1] is None or r[3] is None or r[4] is None:
            continue
        key = (r[1], r[3], r[4])
        if key not in best or _winner_key(r) > _winner_key(best[key]):
            best[key] = r
    want = normalise((r[1], r[0], r[3], r[2], r[4], r[5], r[6], r[7]) for r in best.values())
    assert got == want


def _kmeans_reference(values, k, rounds=20):
    lo, hi = min(values), max(values)
    centres = [lo + (hi - lo) * (2 * j + 1) / (2 * k) for j in range(k)]

    def assign(cs):
        return [min(range(k), key=lambda j: ((v - cs[j]) ** 2, j)) for v in values]

    labels = None
    for _ in range(rounds):
        new = assign(centres)
        if new == labels:
            break
        labels = new
        centres = [
            (sum(v for v, lab in zip(values, labels) if lab == j) / labels.count(j)) if j in labels else centres[j]
            for j in range(k)
        ]
    return assign(centres)


@SETTINGS
@given(st.lists(st.integers(-50, 50).map(float), min_size=1, max_size=25), st.integers(1, 4))
def test_reproducible_kmeans_equals_brute_force(spark, values, k):
    pts = spark.createDataFrame([(i, [v]) for i, v in enumerate(values)], "id int, features array<double>")
    got = {r.id: r.cluster for r in lloyd(pts, [], dim=1, k=k, carry=["id"]).labelled.collect()}
    want = _kmeans_reference(values, k)
    assert [got[i] for i in range(len(values))] == want


words = st.sampled_from(["red", "Red", "fox", "sky", "café", "a_1", "", "  ", ",", "red!"])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(observation, min_size=1, max_size=12), min_size=1, max_size=3))
def test_upserts_equal_brute_force(spark, tmp_path_factory, batches):
    from panelkit.operators.upsert import batch_changes, merge_batches, read_batches, store_batch
    from panelkit.sources.panel_table import read_panel_table

    out = str(tmp_path_factory.mktemp("upsert"))
    stored: dict = {}
    counts = {}
    for i, rows in enumerate(batches):
        store_batch(spark.createDataFrame(rows, OBS_SCHEMA), out + "/batches", i)
        arriving: dict = {}
        for r in rows:
            if r[1] is None or r[3] is None or r[4] is None:
                continue
            key = (r[1], r[3], r[4])
            if key not in arriving or _winner_key(r) > _winner_key(arriving[key]):
                arriving[key] = r
        want = {"inserted": 0, "revised": 0, "unchanged": 0}
        for key, r in arriving.items():
            old = stored.get(key)
            if old is None:
                want["inserted"] += 1
            elif _winner_key(r) > _winner_key(old):
                want["revised" if r[5] != old[5] else "unchanged"] += 1
            else:
                continue
            stored[key] = r
        if arriving:
            counts[i] = (want["inserted"], want["revised"], want["unchanged"])
    assert {r.batch: tuple(r)[1:] for r in batch_changes(read_batches(spark, out + "/batches")).collect()} == counts
    if stored:
        merge_batches(read_batches(spark, out + "/batches"), out + "/panel")
        got = normalise(read_panel_table(spark, out + "/panel").collect())
        assert got == normalise((r[1], r[0], r[3], r[2], r[4], r[5], r[6], r[7]) for r in stored.values())


@SETTINGS
@given(st.lists(st.integers(-30, 30).map(float), min_size=1, max_size=25), st.integers(1, 4))
def test_converged_kmeans_laws_on_random_values(spark, values, k):
    pts = spark.createDataFrame([("g", i, [v]) for i, v in enumerate(values)],
                                "g string, id int, features array<double>")
    rows = lloyd(pts, ["g"], dim=1, k=k, mode="converged", carry=["id"]).labelled.collect()
    members: dict = {}
    for r in rows:
        members.setdefault(r.cluster, []).append(r.features[0])
    assert sorted(members) == list(range(len(members)))
    assert len(members) == min(k, len(set(values)))
    centres = [sum(members[c]) / len(members[c]) for c in sorted(members)]
    assert centres == sorted(centres)
    for r in rows:
        own = (r.features[0] - centres[r.cluster]) ** 2
        assert all(own <= (r.features[0] - c) ** 2 + 1e-9 for c in centres)
