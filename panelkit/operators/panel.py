"""The indicator panel: validation, the current panel, selections and blends.

The raw panel arrives as quarterly releases. A key (economy, indicator, year)
can come again in a later release with a revised value, rows can be loaded
twice, and some rows lack a key. The *current panel* keeps exactly one row per
key: the one from the latest release, later loads and larger values winning
ties. It is computed as a grouped ``max`` over a struct whose field order is the
ranking, so Spark combines map-side before the shuffle: a key repeated a million
times costs one row per map task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PANEL_KEY = ["country_code", "indicator_code", "year"]
PANEL_COLUMNS = [
    "country_code", "country_name", "indicator_code", "indicator_name",
    "year", "value", "release_tag", "loaded_at",
]
OBSERVATION_COLUMNS = [
    "country_name", "country_code", "indicator_name", "indicator_code",
    "year", "value", "release_tag", "loaded_at",
]
# Ranking of competing rows of one key, most significant first. Struct
# comparison orders nulls lowest and strings by UTF-8 bytes (code points).
WINNER_ORDER = ["release_tag", "loaded_at", "value", "country_name", "indicator_name"]


def key_is_null() -> Column:
    """True for rows missing country_code, indicator_code or year."""
    return F.col("country_code").isNull() | F.col("indicator_code").isNull() | F.col("year").isNull()


def usable_rows(observations: DataFrame) -> DataFrame:
    """Rows that carry a full key; the others belong in quarantine."""
    return observations.where(~key_is_null())


def unusable_rows(observations: DataFrame) -> DataFrame:
    """Rows without a full key: the quarantine."""
    return observations.where(key_is_null())


def latest_per_key(rows: DataFrame, key: Sequence[str] = PANEL_KEY,
                   order: Sequence[str] = WINNER_ORDER) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (nulls lowest).

    ``order`` must list every non-key column, so the winner comes back whole.
    """
    winner = F.max(F.struct(*order)).alias("_winner")
    return rows.groupBy(*key).agg(winner).select(*key, "_winner.*")


def current_panel(observations: DataFrame) -> DataFrame:
    """The curated panel: one current row per (country_code, indicator_code, year).

    Filters on key columns applied to the result are pushed below the
    aggregation into the Parquet scan by Catalyst.
    """
    return latest_per_key(usable_rows(observations)).select(*PANEL_COLUMNS)


def select_indicators(panel: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Rows whose indicator_code equals one of ``codes`` exactly."""
    codes = sorted(set(codes))
    if not codes:
        return panel.where(F.lit(False))
    return panel.where(F.col("indicator_code").isin(codes))


def name_contains(word: str, column: str = "indicator_name") -> Column:
    """Case-insensitive substring match; the word is neither trimmed nor split."""
    return F.contains(F.lower(F.col(column)), F.lit(word.lower()))


def search_indicators(panel: DataFrame, word: str) -> DataFrame:
    """Indicators with a row whose name contains ``word``, ignoring case."""
    hit = name_contains(word)
    return (
        panel.groupBy("indicator_code")
        .agg(
            F.min(F.when(hit, F.col("indicator_name"))).alias("indicator_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max(hit).alias("_hit"),
        )
        .where(F.col("_hit"))
        .drop("_hit")
    )


def project_observations(panel: DataFrame) -> DataFrame:
    """Economy, indicator and value as a double; rows are neither merged nor dropped."""
    return panel.select("country_code", "indicator_code", F.col("value").cast("double").alias("value"))


def holdout_split(rows: DataFrame, year: int = 2012, train: str = "rest") -> DataFrame:
    """Label rows ``test`` for the holdout year and ``train`` otherwise.

    ``train='rest'`` keeps later years in training, as the established trend
    datasets do; ``train='before'`` drops them for a leak-free forecast.
    """
    if train not in ("rest", "before"):
        raise ValueError("train must be 'rest' or 'before'")
    if train == "before":
        rows = rows.where(F.col("year") <= year)
    return rows.withColumn("split", F.when(F.col("year") == year, "test").otherwise("train"))


def blend_parts(panel: DataFrame, blends: dict[str, Sequence[str]]) -> DataFrame:
    """Average several indicators per (dataset, country_code, year), matched by key.

    ``blends`` maps a dataset name to the indicator codes it averages; a key
    is kept only where every listed code has a row with a non-null value. One
    shuffle on (dataset, country_code, year), no join: each panel row is routed
    to the datasets that use its code.
    """
    routes = F.array(*[
        F.struct(F.lit(code).alias("code"), F.lit(name).alias("dataset"),
                 F.lit(len(codes)).alias("parts"), F.lit(i).alias("slot"))
        for name, codes in blends.items() for i, code in enumerate(codes)
    ])
    codes = sorted({c for cs in blends.values() for c in cs})
    routed = (
        select_indicators(panel, codes)
        .where(F.col("value").isNotNull())
        .withColumn("_route", F.explode(F.filter(routes, lambda r: r["code"] == F.col("indicator_code"))))
    )
    width = max(len(c) for c in blends.values())
    slot_values = [
        F.max(F.when(F.col("_route.slot") == i, F.col("value"))).alias(f"part_{i}")
        for i in range(width)
    ]
    return (
        routed.groupBy(F.col("_route.dataset").alias("dataset"), "country_code", "year")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("_route.parts").alias("_parts"),
            F.min("country_name").alias("country_name"),
            F.avg("value").alias("value"),
            *slot_values,
        )
        .where(F.col("_n") == F.col("_parts"))
        .drop("_n", "_parts")
    )


def blend_indicators(panel: DataFrame, left: str, right: str) -> DataFrame:
    """Mean of two indicators per economy and year where both have a value."""
    return (
        blend_parts(panel, {"blend": (left, right)})
        .select("country_code", "country_name", "year",
                F.col("part_0").alias("left_value"), F.col("part_1").alias("right_value"),
                ((F.col("part_0") + F.col("part_1")) / 2).alias("value"))
    )
