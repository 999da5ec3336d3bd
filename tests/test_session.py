from __future__ import annotations

from panelkit.session import checkpoint_root, job_dir


def test_job_dir_uses_the_given_folder(spark):
    assert job_dir(spark, "x", "/shared/out/") == "/shared/out"


def test_default_job_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = job_dir(spark, "cluster_report"), job_dir(spark, "cluster_report")
    assert a != b
    assert a.startswith(root + "/panelkit/cluster_report-") and b.startswith(root + "/panelkit/")
