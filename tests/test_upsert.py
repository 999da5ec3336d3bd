"""Batches of the panel that are interrupted, repeated, late or given odd rows."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from panelkit.operators.upsert import batch_changes, merge_batches, read_batches, store_batch
from panelkit.plans import panel
from panelkit.sources.panel_table import read_panel_table
from panelkit.sources.schemas import OBSERVATIONS


def observations(spark, *rows):
    """Made-up releases: (economy, year, value, release)."""
    return spark.createDataFrame(
        [("Aland", c, "Index", "I.X", y, v, r, datetime(2020, 1, 1)) for c, y, v, r in rows], OBSERVATIONS)


def stored(spark, table):
    return sorted((r.country_code, r.year, r.value, r.release_tag) for r in read_panel_table(spark, table).collect())


def changes(spark, folder):
    return sorted(tuple(r) for r in batch_changes(read_batches(spark, folder)).collect())


@pytest.mark.parametrize("dies_at", ["batch", "table"])
def test_a_batch_that_dies_and_is_retried_loses_nothing(spark, out_dir, dies_at):
    folder, table = f"{out_dir}/batches", f"{out_dir}/panel"
    store_batch(observations(spark, ("AAA", 2000, 1.0, "R1"), ("BBB", 2000, 2.0, "R1")), folder, 0)
    merge_batches(read_batches(spark, folder), table)
    batch = observations(spark, ("AAA", 2000, 3.0, "R2"), ("CCC", 2000, 4.0, "R2"))
    if dies_at == "batch":  # part of the batch was written
        store_batch(batch.limit(1), folder, 1)
    else:  # the batch was written, and part of the panel
        store_batch(batch, folder, 1)
        observations(spark, ("AAA", 2000, 3.0, "R2")).write.mode("overwrite").partitionBy("indicator_code").parquet(table)
    store_batch(batch, folder, 1)
    merge_batches(read_batches(spark, folder), table)
    assert changes(spark, folder) == [(0, 2, 0, 0), (1, 1, 1, 0)]
    assert stored(spark, table) == [("AAA", 2000, 3.0, "R2"), ("BBB", 2000, 2.0, "R1"), ("CCC", 2000, 4.0, "R2")]


def test_a_batch_reads_and_writes_its_own_rows_only(spark, out_dir):
    first, later = observations(spark, ("AAA", 2000, 1.0, "R1")), observations(spark, ("AAA", 2000, 2.0, "R2"))
    store_batch(first, out_dir, 0)
    before = {f: f.stat().st_mtime_ns for f in Path(out_dir, "batch=0").iterdir()}
    store_batch(later, out_dir, 1)
    assert before == {f: f.stat().st_mtime_ns for f in Path(out_dir, "batch=0").iterdir()}


def test_late_rows_of_an_older_release_count_nowhere(spark, out_dir):
    for i, row in enumerate([("AAA", 2000, 5.0, "R2"), ("AAA", 2000, 1.0, "R1"), ("AAA", 2000, 5.0, "R3"), ("AAA", 2000, None, "R4")]):
        store_batch(observations(spark, row), out_dir, i + 9)  # ids of one and two digits
    assert changes(spark, out_dir) == [(9, 1, 0, 0), (10, 0, 0, 0), (11, 0, 0, 1), (12, 0, 1, 0)]


def test_no_batches_make_an_empty_panel(spark, out_dir):
    merge_batches(read_batches(spark, f"{out_dir}/none"), f"{out_dir}/panel")
    assert stored(spark, f"{out_dir}/panel") == [] == changes(spark, f"{out_dir}/none")


def test_new_releases_are_merged_without_reading_old_ones(spark, tmp_path):
    rows = [("AAA", 2000, 1.0, "R1"), ("BBB", 2000, 5.0, "R1"), ("AAA", 2000, 2.0, "R2")]
    merge = lambda rows, releases: sorted(map(tuple, (
        observations(spark, *rows).write.mode("overwrite").parquet(f"{tmp_path}/observations.parquet"),
        panel.panel_release_merge(spark, str(tmp_path), out_dir=f"{tmp_path}/out", releases=releases).collect())[1]))
    assert merge(rows[:2], None) == [("R1", 2, 0, 0)]
    assert merge(rows[2:], ["R2"]) == [("R1", 2, 0, 0), ("R2", 0, 1, 0)]  # the observations hold the new release only
    assert stored(spark, f"{tmp_path}/out/panel") == [("AAA", 2000, 2.0, "R2"), ("BBB", 2000, 5.0, "R1")]


def test_releases_merged_twice_into_one_folder_start_anew(spark, tmp_path):
    def run(value):
        rows = observations(spark, ("AAA", 2000, 1.0, "R1"), ("AAA", 2000, value, "R2"), ("BBB", 2000, 5.0, "R2"))
        rows.write.mode("overwrite").parquet(f"{tmp_path}/observations.parquet")
        report = panel.panel_release_merge(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()
        return sorted(map(tuple, report)), stored(spark, f"{tmp_path}/out/panel")

    first = run(2.0)
    assert first == ([("R1", 1, 0, 0), ("R2", 1, 1, 0)], [("AAA", 2000, 2.0, "R2"), ("BBB", 2000, 5.0, "R2")])
    assert run(2.0) == first
    assert run(99.0)[1][0] == ("AAA", 2000, 99.0, "R2")


def test_a_stored_row_without_release_keeps_its_fields(spark, out_dir):
    store_batch(observations(spark, ("AAA", 2000, 1.0, None)), f"{out_dir}/batches", 0)
    store_batch(observations(spark, ("BBB", 2000, 2.0, "R1")), f"{out_dir}/batches", 1)
    merge_batches(read_batches(spark, f"{out_dir}/batches"), f"{out_dir}/panel")
    assert stored(spark, f"{out_dir}/panel") == [("AAA", 2000, 1.0, None), ("BBB", 2000, 2.0, "R1")]
