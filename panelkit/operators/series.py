"""Yearly series of the panel: filling their gaps, finding the year in which they jump, and replaying forecasts.

A series is the reported values of one economy and indicator. It has at most one row per year, so it is a window of
bounded size however large the panel is; all series are worked on together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["country_code", "indicator_code"]
#: Years a series needs on either side of a break.
BREAK_ROWS = 3


def reported(panel: DataFrame) -> DataFrame:
    """Panel rows with a usable value: neither null, NaN nor infinite."""
    return panel.where(F.abs(F.col("value")) < float("inf"))


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Every year from a series' first to its last reported one: value, and whether it was filled.

    Each reported year also answers for the gap behind it, whose values lie on the straight line to the next
    reported year. A series without reported years is absent.
    """
    by_year = Window.partitionBy(*SERIES).orderBy("year")
    following, after = F.lead("year").over(by_year), F.lead("value").over(by_year)
    spans = reported(panel).select(*SERIES, F.col("year").alias("_from"), F.col("value").alias("_value"),
                                   following.alias("_to"), after.alias("_after"))
    years = F.explode(F.sequence("_from", F.coalesce(F.col("_to") - 1, "_from"))).alias("year")
    line = F.col("_value") + (F.col("_after") - F.col("_value")) * (F.col("year") - F.col("_from")) / (F.col("_to") - F.col("_from"))
    filled = F.col("year") > F.col("_from")
    return spans.select("*", years).select(*SERIES, "year", F.when(filled, line).otherwise(F.col("_value")).alias("value"), filled.alias("filled"))


def breaks(panel: DataFrame) -> DataFrame:
    """The year in which each series jumps furthest away from its own trend: break_year, jump and explained.

    For every year with enough rows before it and from it on, a straight line with a jump in that year is fitted by
    least squares. Both sides share the slope, so their moments decide the fit: with sums of squares of time (tt), of
    values (vv) and of products (tv) around each side's means, added over both sides, the error is vv - tv**2 / tt.
    The plain line is taken off first, which changes neither errors nor jumps and keeps the digits that matter.

    ``explained`` is the share of the plain line's squared error that the jump removes. Series that are a straight line
    have no break, and of years that fit equally well the earliest is named.
    """
    whole = Window.partitionBy(*SERIES)
    by_year = whole.orderBy("year")
    sides = {"a": by_year.rowsBetween(Window.unboundedPreceding, -1), "b": by_year.rowsBetween(0, Window.unboundedFollowing)}

    rows = reported(panel).select(*SERIES, "year", "value", (F.col("year") - F.min("year").over(whole)).cast("double").alias("_t"))
    slope = F.try_divide(F.covar_pop("_t", "value").over(whole), F.var_pop("_t").over(whole))
    off_line = F.col("value") - F.avg("value").over(whole) - slope * (F.col("_t") - F.avg("_t").over(whole))
    rows = rows.select(*SERIES, "year", "_t", off_line.alias("_v"), F.max(F.abs("value")).over(whole).alias("_size"))
    moments = []
    for side, frame in sides.items():
        n = F.count("_v").over(frame)
        moments += [n.alias(f"_n{side}"), F.avg("_t").over(frame).alias(f"_t{side}"), F.avg("_v").over(frame).alias(f"_v{side}"),
                    (n * F.var_pop("_t").over(frame)).alias(f"_tt{side}"), (n * F.var_pop("_v").over(frame)).alias(f"_vv{side}"),
                    (n * F.covar_pop("_t", "_v").over(frame)).alias(f"_tv{side}")]
    plain = F.sum(F.col("_v") * F.col("_v")).over(whole)
    fits = rows.select(*SERIES, "year", "_size", plain.alias("_plain"), F.count("_v").over(whole).alias("_n"), *moments)
    fits = fits.where((F.col("_na") >= BREAK_ROWS) & (F.col("_nb") >= BREAK_ROWS))
    # Rounding leaves about 1e-16 of a value; what is within 1e-12 of the line is on it.
    fits = fits.where(F.col("_plain") > F.col("_n") * F.pow(F.col("_size") * 1e-12, F.lit(2)))
    tt, vv, tv = (F.col(f"_{m}a") + F.col(f"_{m}b") for m in ("tt", "vv", "tv"))
    slope = tv / tt
    fits = fits.select(*SERIES, "year", "_plain", F.greatest(vv - slope * tv, F.lit(0.0)).alias("_error"),
                       (F.col("_vb") - F.col("_va") - slope * (F.col("_tb") - F.col("_ta"))).alias("jump"))
    good = F.col("_error") <= F.min("_error").over(whole) + 1e-9 * F.col("_plain")
    first = F.min_by(F.struct("jump", (1 - F.col("_error") / F.col("_plain")).alias("explained")), "year").alias("_best")
    return fits.withColumn("_good", good).where("_good").groupBy(*SERIES).agg(F.min("year").alias("break_year"), first).select(
        *SERIES, "break_year", "_best.jump", "_best.explained")


def backtest(panel: DataFrame) -> DataFrame:
    """How well a straight line forecasts each indicator, against repeating the last value.

    Every row with two or more rows before it in its series is forecast from those alone, both ways. Per indicator:
    n_series, n_forecasts, and the mean absolute errors mae_trend and mae_last over all its forecasts.
    """
    by_year = Window.partitionBy(*SERIES).orderBy("year")
    before = by_year.rowsBetween(Window.unboundedPreceding, -1)
    rows = reported(panel).select(*SERIES, "year", "value", F.col("year").cast("double").alias("_t"))
    slope = F.try_divide(F.covar_pop("_t", "value").over(before), F.var_pop("_t").over(before))
    line = F.avg("value").over(before) + slope * (F.col("_t") - F.avg("_t").over(before))
    forecasts = rows.select(*SERIES, F.count("value").over(before).alias("_n"), F.abs(line - F.col("value")).alias("_trend"),
                            F.abs(F.lag("value").over(by_year) - F.col("value")).alias("_last"))
    # Series are added up where they lie; one row for each is shuffled.
    series = forecasts.where("_n >= 2").groupBy(*SERIES).agg(F.count("*").alias("_n"), F.sum("_trend").alias("_trend"), F.sum("_last").alias("_last"))
    return series.groupBy("indicator_code").agg(
        F.count("*").alias("n_series"), F.sum("_n").alias("n_forecasts"),
        (F.sum("_trend") / F.sum("_n")).alias("mae_trend"), (F.sum("_last") / F.sum("_n")).alias("mae_last"))
