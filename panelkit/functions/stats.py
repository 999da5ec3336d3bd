"""Scaling, goodness-of-fit and least-squares expressions over aggregate columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative threshold under which two features count as collinear: the
# determinant of their covariance matrix against the product of variances.
COLLINEAR_TOLERANCE = 1e-10


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd, and 0 when sd is 0 or null (one row, equal values)."""
    return F.when(sd > 0, (x - mean) / sd).otherwise(F.lit(0.0))


def mean_ratio_shift(x: Column, mean: Column, sd: Column) -> Column:
    """x - mean / sd; the shift is 0 when sd is 0 or null."""
    return x - F.when(sd > 0, mean / sd).otherwise(F.lit(0.0))


def r_squared(sse: Column, sst: Column) -> Column:
    """1 - SSE / SST; null when SST is 0 or either side is null. May be negative."""
    return F.lit(1.0) - F.try_divide(sse, sst)


def two_feature_ols(n: Column, mean_y: Column, mean_a: Column, mean_b: Column,
                    var_a: Column, var_b: Column, cov_ab: Column,
                    cov_ay: Column, cov_by: Column, min_rows: int = 3
                    ) -> tuple[Column, Column, Column]:
    """Least squares y = c + a*x_a + b*x_b from population moments.

    Returns (coef_a, coef_b, intercept); all null when there are fewer than
    ``min_rows`` rows or the features are (numerically) collinear.
    """
    det = var_a * var_b - cov_ab * cov_ab
    ok = (n >= min_rows) & (det > F.lit(COLLINEAR_TOLERANCE) * var_a * var_b)
    coef_a = F.when(ok, (cov_ay * var_b - cov_by * cov_ab) / det)
    coef_b = F.when(ok, (cov_by * var_a - cov_ay * cov_ab) / det)
    intercept = F.when(ok, mean_y - coef_a * mean_a - coef_b * mean_b)
    return coef_a, coef_b, intercept
