from __future__ import annotations

import os
import subprocess
import sys

import pytest

from panelkit.__main__ import _value, resolve


def test_parameter_values():
    assert _value("4") == 4 and _value("0.5") == 0.5 and _value("EN.POW.ACC.PC") == "EN.POW.ACC.PC"
    assert _value("that,energy") == ["that", "energy"]


def test_resolve_names_a_job():
    from panelkit.plans import tiers
    assert resolve("plans.tiers.cluster_report") is tiers.cluster_report
    with pytest.raises(SystemExit):
        resolve("cluster_report")


def test_command_line_run(tmp_path, sf0001):
    out = str(tmp_path / "result.parquet")
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] pyspark-shell")
    done = subprocess.run(
        [sys.executable, "-m", "panelkit", "plans.panel.mean_by_key", sf0001, "indicator=PO.MORT.CRD",
         "--output", out],
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), env=env,
        capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
