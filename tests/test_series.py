"""Versions, gaps and breaks of series: reference SQL, fits by brute force, and cases worked by hand."""

from __future__ import annotations

import itertools
from datetime import datetime

import numpy as np
import pytest

from panelkit.operators.history import as_of, value_versions
from panelkit.operators.series import backtest, breaks, fill_gaps
from panelkit.plans import panel, series, series_sql
from panelkit.sources.schemas import OBSERVATIONS
from tests.oracle import assert_same_rows, normalise

PANEL = "country_code string, indicator_code string, year int, value double"


@pytest.mark.parametrize("job,sql", [
    (series.panel_history, series_sql.PANEL_HISTORY_SQL),
    (series.fill_panel_gaps, series_sql.FILL_PANEL_GAPS_SQL),
    (series.trend_backtest, series_sql.TREND_BACKTEST_SQL),
], ids=["panel_history", "fill_panel_gaps", "trend_backtest"])
def test_series_jobs_match_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_history_agrees_with_the_merged_panel(spark, odd, out_dir):
    history = series.panel_history(spark, odd, out_dir=out_dir)
    now = panel.ingest_panel(spark, odd).select("country_code", "indicator_code", "year", "value")
    assert normalise(history.where("valid_to is null").select(*now.columns).collect()) == normalise(now.collect())
    started = {r.valid_from: r["count"] for r in history.groupBy("valid_from").count().collect()}
    merged = panel.panel_release_merge(spark, odd).collect()
    assert started == {r.release_tag: r.inserted + r.revised for r in merged if r.inserted + r.revised}
    release = sorted(started)[len(started) // 2]
    observations = spark.read.parquet(f"{odd}/observations.parquet").where(f"release_tag <= '{release}'")
    then = panel.current_panel(observations).select(*now.columns)
    assert normalise(series.panel_as_of(spark, f"{out_dir}/history", release).collect()) == normalise(then.collect())


def test_versions_worked_case(spark):
    # Made-up releases of one value: repeated, revised, withdrawn, reported again; the last row was loaded late.
    releases = [("R1", 5.0), ("R2", 5.0), ("R3", 6.0), ("R4", None), ("R5", None), ("R7", 6.0), ("R6", 6.0)]
    rows = spark.createDataFrame([("A", "AAA", "I", "I.X", 2000, v, r, datetime(2020, 1, i + 1)) for i, (r, v) in enumerate(releases)], OBSERVATIONS)
    versions = value_versions(rows)
    assert {tuple(r)[3:] for r in versions.collect()} == {(5.0, "R1", "R3"), (6.0, "R3", "R4"), (None, "R4", "R6"), (6.0, "R6", None)}
    assert [as_of(versions, r).first() and as_of(versions, r).first().value for r in ("R0", "R2", "R3", "R5", "R9")] == [None, 5.0, 6.0, None, 6.0]


def test_gaps_worked_case(spark):
    rows = [("A", "I", 2010, 10.0), ("A", "I", 2011, None), ("A", "I", 2013, 16.0), ("A", "I", 2014, None), ("B", "I", 2010, None),
            ("C", "I", 2001, 1.0), ("D", "I", 2000, float("nan")), ("D", "I", 2001, 4.0), ("D", "I", 2002, float("inf")), ("D", "I", 2003, 2.0)]
    got = [tuple(r)[:1] + tuple(r)[2:] for r in fill_gaps(spark.createDataFrame(rows, PANEL)).orderBy("country_code", "year").collect()]
    assert got == [("A", 2010, 10.0, False), ("A", 2011, 12.0, True), ("A", 2012, 14.0, True), ("A", 2013, 16.0, False),
                   ("C", 2001, 1.0, False), ("D", 2001, 4.0, False), ("D", 2002, 3.0, True), ("D", 2003, 2.0, False)]


def fitted_break(years, values):
    """(break_year, jump, explained) by fitting every candidate with numpy."""
    t, y = np.array(years, float) - years[0], np.array(values)
    line = np.stack([np.ones_like(t), t], axis=1)

    def fit(x):
        x = x.copy()
        c = np.linalg.lstsq(x, y - y.mean(), rcond=None)[0]
        return ((y - y.mean() - x @ c) ** 2).sum(), c[-1]

    plain = fit(line)[0]
    if len(years) < 6 or plain <= len(y) * (1e-12 * np.abs(y).max()) ** 2:
        return None
    fits = [(*fit(np.column_stack([line, t >= t[i]])), years[i]) for i in range(3, len(years) - 2)]
    least = min(f[0] for f in fits)
    error, jump, year = next(f for f in fits if f[0] <= least + 1e-9 * plain)
    return year, jump, 1 - error / plain


def test_breaks_match_fits_of_every_candidate(spark):
    rng = np.random.default_rng(3)
    made = {"worked": (range(2010, 2016), [1, 2, 3, 9, 10, 11]), "line": (range(2000, 2012), [0.1 * i + 1e6 for i in range(12)]), "flat": (range(9), [3.3] * 9),
            "short": (range(5), [1, 2, 3, 9, 9]), "tied": (range(2000, 2009), [0, 0, 0, 1, 0, -1, 0, 0, 0])}
    for i, (size, jump) in enumerate(itertools.product([1.0, 1e-6, 1e13], [0, 2, 50])):
        years = np.sort(rng.choice(np.arange(1960, 2021), rng.integers(6, 40), replace=False))
        made[f"r{i}"] = (years, size * (100 + 3 * (years - 1960) + rng.normal(size=len(years)) + jump * (years >= years[len(years) // 2])))
    rows = [(name, "I", int(t), float(v)) for name, (years, values) in made.items() for t, v in zip(years, values)] + [("worked", "I", 1999, None)]
    got = {r.country_code: tuple(r)[2:] for r in breaks(spark.createDataFrame(rows, PANEL)).collect()}
    want = {name: fit for name, (years, values) in made.items() if (fit := fitted_break(list(years), [float(v) for v in values]))}
    assert got.keys() == want.keys() and got["worked"] == pytest.approx((2013, 5, 1))
    for name, fit in want.items():
        assert got[name] == pytest.approx(fit, rel=1e-6), name


def test_breaks_of_the_panel_match_fits(spark, odd):
    rows = series.load_panel(spark, odd).where("indicator_code = 'EN.POW.ACC.PC' and value is not null").orderBy("country_code", "year").collect()
    want = {code: fit for code, group in itertools.groupby(rows, lambda r: r.country_code)
            if (fit := fitted_break(*zip(*[(r.year, r.value) for r in group])))}
    got = {r.country_code: tuple(r)[2:] for r in series.series_breaks(spark, odd).where("indicator_code = 'EN.POW.ACC.PC'").collect()}
    assert got.keys() == want.keys()
    for code, fit in want.items():
        assert got[code] == pytest.approx(fit, rel=1e-6, abs=1e-9), code


def test_backtest_worked_case(spark):
    rows = [("A", "I", 2010 + i, float(v)) for i, v in enumerate([1, 2, 3, 5, 7])] + [("B", "I", 2000, 1.0), ("B", "I", 2001, 4.0), ("B", "J", 2002, 4.0)]
    assert [tuple(r) for r in backtest(spark.createDataFrame(rows, PANEL)).collect()] == [("I", 1, 3, pytest.approx(2 / 3), pytest.approx(5 / 3))]
