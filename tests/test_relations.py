"""Regression, correlation and tier agreement of indicators."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.operators.moments import correlation, gather_cases, number_columns, pair_moments
from panelkit.operators.regression import fit_economy_effects
from panelkit.plans import relations, relations_sql, trends, trends_sql
from panelkit.plans.common import load_panel
from panelkit.sources.schemas import OBSERVATIONS
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (relations.indicator_correlations, relations_sql.INDICATOR_CORRELATIONS_SQL),
    (relations.indicator_tier_agreement, relations_sql.INDICATOR_TIER_AGREEMENT_SQL),
    (trends.trend_economy_effects, trends_sql.TREND_ECONOMY_EFFECTS_SQL),
], ids=["indicator_correlations", "indicator_tier_agreement", "trend_economy_effects"])
def test_relations_match_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def correlations(spark, cells):
    cells = spark.createDataFrame(cells, "country_code string, year int, indicator_code string, value double").repartition(3)
    columns = number_columns(cells, "indicator_code")
    found = correlation(pair_moments(gather_cases(cells.join(columns, "indicator_code"), ["country_code", "year"])))
    return {(r.left, r.right): (r.n, r.correlation) for r in found.where("left < right").collect()}


def test_correlation_worked_case(spark):
    cells = [("A", 2010, "l", 1.0), ("A", 2011, "l", 2.0), ("B", 2010, "l", 3.0), ("B", 2012, "l", 9.0),
             ("A", 2010, "r", 6.0), ("A", 2011, "r", 4.0), ("B", 2010, "r", 2.0), ("A", 2010, "s", 0.1), ("A", 2011, "s", 0.1), ("B", 2012, "t", 1.0)]
    got = correlations(spark, cells)
    assert got == {(0, 1): (3, pytest.approx(-1)), (0, 2): (2, None), (1, 2): (2, None), (0, 3): (1, None)}


def test_correlation_keeps_small_spreads_of_large_values(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=900)
    y = x + rng.normal(size=900)
    # Half of the first column lies where the second is absent, and far away.
    cells = [("A", i, "l", 1e9 + v) for i, v in enumerate(x.tolist())] + [("B", i, "l", 1e15) for i in range(900)] + [("A", i, "r", v * 1e-9) for i, v in enumerate(y.tolist())]
    assert correlations(spark, cells)[0, 1] == (900, pytest.approx(np.corrcoef(1e9 + x, y)[0, 1], rel=1e-9))


def write_observations(spark, path, rows):
    """rows: economy, indicator, year, value of a made-up panel."""
    spark.createDataFrame([("n", c, "i", i, int(t), None if v is None else float(v), "R1", None) for c, i, t, v in rows], OBSERVATIONS).write.parquet(f"{path}/observations.parquet")
    return str(path)


def fitted(cases, target, features):
    """Coefficients and held-out r2 by numpy; cases: (year, values by code)."""
    matrix = lambda rows: np.array([[v[f] for f in features] + [1.0] for _, v in rows])
    train, test = ([c for c in cases if (c[0] == 2012) == held] for held in (False, True))
    scale = np.abs(matrix(train)).max(0)
    y, z = (np.array([v[target] for _, v in rows]) for rows in (train, test))
    c = np.linalg.lstsq(matrix(train) / scale, y, rcond=None)[0] / scale
    return {**dict(zip([*features, "intercept"], c))}, len(train), len(test), 1 - ((z - matrix(test) @ c) ** 2).sum() / ((z - z.mean()) ** 2).sum()


def test_regression_matches_numpy(spark, odd):
    names = [relations.DEATH_RATE, *relations.EXPLAINING]
    cases = {}
    for r in load_panel(spark, odd).where("value is not null").collect():
        if r.indicator_code in names:
            cases.setdefault((r.country_code, r.year), {})[r.indicator_code] = r.value
    want, n_train, n_test, r2 = fitted([(year, v) for (_, year), v in cases.items() if len(v) == len(names)], names[0], names[1:])
    for features in (names[1:], names[:0:-1] + names[1:]):
        got = relations.indicator_regression(spark, odd, features=features).collect()
        assert {r.term: r.coefficient for r in got} == pytest.approx(want, rel=1e-6)
        assert [tuple(r)[2:] for r in got] == [(n_train, n_test, pytest.approx(r2, rel=1e-6))] * 4


def test_regression_without_a_unique_fit(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = []
    for year in range(2000, 2014):
        for economy in "AB":
            a, b = rng.normal(size=2)
            values = {"Y": 2 * a - b + 7, "A": a, "B": b * 1e12, "TWICE": 2 * a + 5, "SUM": a + b, "FLAT": 0.1}
            rows += [(economy, code, year, v) for code, v in values.items()]
    data = write_observations(spark, tmp_path, rows)
    fit = lambda *features: {r.term: (r.coefficient, r.n_train, r.n_test, r.r2) for r in relations.indicator_regression(spark, data, "Y", features).collect()}
    good = fit("B", "A", "A")
    assert {t: v[0] for t, v in good.items()} == pytest.approx({"A": 2, "B": -1e-12, "intercept": 7}) and good["A"][1:] == (26, 2, pytest.approx(1))
    assert fit("A", "TWICE") == dict.fromkeys(["A", "TWICE", "intercept"], (None, 26, 2, None))
    assert fit("A", "B", "SUM")["SUM"] == fit("A", "FLAT")["A"] == (None, 26, 2, None)
    assert fit("A", "ABSENT")["A"] == (None, 0, 0, None)
    assert fit().keys() == {"intercept"} and fit("Y")["Y"][0] == pytest.approx(1)


def test_tier_agreement_worked_case(spark):
    tiers = [("l", "A", 0), ("l", "B", 0), ("l", "C", 1), ("r", "A", 2), ("r", "B", 2), ("r", "C", 2), ("r", "D", 0), ("s", "D", 1)]
    got = relations.tier_agreement(spark.createDataFrame(tiers, "indicator_code string, country_code string, cluster int")).collect()
    assert [tuple(r) for r in got] == [("l", "r", 3, 3, 1, 3, 1, pytest.approx(1 / 3))]


def test_economy_effects_worked_case(spark):
    series = {"A": [10, 12, 14, 17], "B": [20, 22, 24, 25]}
    rows = [("d", "test" if y == 2012 else "train", c, y, float(v)) for c, values in series.items() for y, v in zip(range(2009, 2013), values)]
    rows += [("d", "test", "C", 2012, 9.0), ("e", "train", "A", 2000, 1.0), ("e", "test", "A", 2012, 1.0)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in fit_economy_effects(spark.createDataFrame(rows, "dataset string, split string, country_code string, year int, value double"), 2012).collect()}
    assert got == {("d", "A"): (16, 3, 17, 2, 0.9375), ("d", "B"): (26, 3, 25, 2, 0.9375), ("d", "C"): (None, 0, 9, 2, 0.9375), ("e", "A"): (None, 1, 1, None, None)}
