"""Versions of panel values: which value each key had, and through which releases.

A release that repeats the value before it changes nothing, so a version lasts from the release that brought its value
to the one that replaced it. Only the order of releases counts, not when their rows were loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.panel import PANEL_KEY, WINNER_ORDER, latest_per_key, usable_rows

HISTORY_COLUMNS = [*PANEL_KEY, "value", "valid_from", "valid_to"]


def release_winners(observations: DataFrame) -> DataFrame:
    """One row per key and release: the row that stands for the key in that release."""
    return latest_per_key(usable_rows(observations), key=[*PANEL_KEY, "release_tag"],
                          order=[c for c in WINNER_ORDER if c != "release_tag"])


def value_versions(observations: DataFrame) -> DataFrame:
    """Every version of every key: its value, the release it came with (``valid_from``) and the release that replaced
    it (``valid_to``, null for the version in force).

    Rows are combined per key and release before the shuffle, and a window then holds one row per release. A null value
    (not reported) is a version of its own.
    """
    key = Window.partitionBy(*PANEL_KEY).orderBy("release_tag")
    before = F.lag(F.struct("value")).over(key)  # null only where the key has no earlier release
    starts = before.isNull() | ~F.col("value").eqNullSafe(before["value"])
    versions = release_winners(observations).withColumn("_starts", starts).where("_starts")
    return versions.select(*PANEL_KEY, "value", F.col("release_tag").alias("valid_from"),
                           F.lead("release_tag").over(key).alias("valid_to"))


def as_of(history: DataFrame, release: str) -> DataFrame:
    """Key and value of the panel as it stood after ``release``."""
    since, until = F.col("valid_from"), F.col("valid_to")
    return history.where((since.isNull() | (since <= release)) & (until.isNull() | (until > release))).select(*PANEL_KEY, "value")
