"""Streaming jobs equal their batch counterparts, with input files written here."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from panelkit.operators.regression import r2_by_group
from panelkit.plans import panel_sql, trends_sql
from panelkit.plans.common import load_panel
from panelkit.plans.trends import trend_rows
from panelkit.sources.delimited import write_delimited
from panelkit.streaming.ingest import stream_ingest_panel
from panelkit.streaming.trend import latest_r2, stream_r2, stream_trend_fit, stream_trend_scoring
from tests.oracle import assert_same_rows


def test_ingest_stream_equals_batch_ingest(spark, odd, tmp_path):
    source = str(tmp_path / "source")
    spark.read.parquet(odd + "/observations.parquet").repartition(3).write.parquet(source)
    table = stream_ingest_panel(spark, source, out_dir=str(tmp_path / "out"))
    assert_same_rows(table, panel_sql.INGEST_PANEL_SQL, odd)


def _trend_files(spark, data_dir, dataset, split, path):
    rows = trend_rows(load_panel(spark, data_dir)).where((F.col("dataset") == dataset) & (F.col("split") == split))
    write_delimited(rows.select("value", "year", "country_code", "country").repartition(3), path, sep=";")


def test_streamed_fit_equals_batch_fit(spark, sf001, tmp_path):
    source = str(tmp_path / "train")
    _trend_files(spark, sf001, "exhaustible", "train", source)
    fit = stream_trend_fit(spark, sf001, source, "exhaustible", out_dir=str(tmp_path / "out"))
    assert_same_rows(fit, trends_sql.forecast_ctes("true") + """
SELECT dataset, n_train, coef_year, coef_index, intercept
FROM coef WHERE dataset = 'exhaustible'""", sf001)


def test_streamed_r2_equals_batch_r2(spark, sf001, tmp_path):
    source = str(tmp_path / "test")
    _trend_files(spark, sf001, "nuclear", "test", source)
    r2 = stream_r2(spark, sf001, source, "nuclear", out_dir=str(tmp_path / "out"))
    assert_same_rows(r2, trends_sql.forecast_ctes("true") + """
SELECT dataset, n_test, r2 FROM fit WHERE dataset = 'nuclear'""", sf001)


def test_running_r2_describes_the_rows_so_far(spark, sf001, tmp_path):
    written, source, out = tmp_path / "written", tmp_path / "test", str(tmp_path / "out")
    _trend_files(spark, sf001, "renewable", "test", str(written))
    source.mkdir()
    for i, file in enumerate(sorted(written.glob("*.csv"))):
        os.link(file, source / file.name)
        scored = stream_trend_scoring(spark, sf001, str(source), "renewable", out_dir=out)
        running = latest_r2(spark, out, "renewable").first()
        assert (running.n_scored, running.r2) == (scored.count(), pytest.approx(r2_by_group(scored.withColumn("dataset", F.lit("d"))).first().r2))
        assert len(os.listdir(f"{out}/r2")) == min(i + 1, 2)  # old results are written over


def test_a_failing_stream_stops_the_other(spark, sf001, tmp_path):
    source = tmp_path / "test"
    source.mkdir()
    (source / "a.csv").write_text("not a number;2012;AAA;A\n")
    with pytest.raises(StreamingQueryException):
        stream_trend_scoring(spark, sf001, str(source), "renewable", out_dir=str(tmp_path / "out"))
    assert not spark.streams.active
