"""Session helpers: where jobs put side outputs and checkpoints.

Jobs never write to a machine-local temporary folder. Side outputs (reports,
extracts, curated tables) go under an output folder the caller names, or, when
none is given, under a fresh folder inside the shared checkpoint directory that
the cluster configures as ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` is read first; a directory set through
    ``SparkContext.setCheckpointDir`` is accepted as well. The folder must be
    visible to every executor, so it is never invented here.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        context = _context(spark)
        root = context.getCheckpointDir() if context is not None else None
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write checkpoints and side outputs there"
        )
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext, or None for a Spark Connect session (which has none)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the session's shared folder.

    Under Spark Connect the server's ``spark.checkpoint.dir`` applies as is.
    """
    sc = _context(spark)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Output folder of one run of ``job``.

    A caller-supplied folder is used as given. Otherwise every run gets its own
    folder under the shared checkpoint root, so reruns never collide.
    """
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/panelkit/{job}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "panelkit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE coalesces shuffle partitions and splits skewed join partitions at run
    time; the session time zone is pinned to UTC so timestamps round-trip.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Checkpoint files of iterative jobs are removed once no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
