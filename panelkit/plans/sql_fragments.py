"""Reference SQL shared by the jobs' own checks.

These statements state, in portable SQL over the raw tables, what several jobs
return. The test suite runs them in DuckDB and compares the rows with the
Spark results. ``current_panel_cte`` is the curated panel; ``kmeans_ctes``
unrolls the reproducible one-dimensional k-means round by round.
"""

from __future__ import annotations


def current_panel_cte(name: str = "panel") -> str:
    """CTE ``name``: one current row per (country_code, indicator_code, year)."""
    return f"""{name} AS (
  SELECT country_code, country_name, indicator_code, indicator_name, year, value, release_tag,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country_code, indicator_code, year
      ORDER BY release_tag DESC NULLS LAST, loaded_at DESC NULLS LAST, value DESC NULLS LAST,
               country_name DESC NULLS LAST, indicator_name DESC NULLS LAST) AS rn
    FROM observations
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL)
  WHERE rn = 1)"""


def scaled_means_ctes(indicator: str, panel: str = "panel") -> str:
    """``pts``: one row per economy with mean, z-score and mean-ratio shift."""
    return f"""means AS (
  SELECT country_code, min(country_name) AS country_name, avg(value) AS mean_value
  FROM {panel} WHERE indicator_code = '{indicator}' AND value IS NOT NULL
  GROUP BY country_code),
stats AS (SELECT avg(mean_value) AS m, stddev_samp(mean_value) AS s FROM means),
pts AS (
  SELECT means.*,
         CASE WHEN s > 0 THEN (mean_value - m) / s ELSE 0.0 END AS scaled_value,
         mean_value - CASE WHEN s > 0 THEN m / s ELSE 0.0 END AS shifted_value
  FROM means CROSS JOIN stats)"""


def kmeans_ctes(points: str, value: str, k: int, rounds: int = 20, suffix: str = "",
                group: str | None = None) -> str:
    """CTEs c0..c{rounds}: centres after each round; ``labels`` the final assignment.

    ``suffix`` is appended to every CTE name, so several runs fit in one query.
    With ``group`` every group of ``points`` is clustered on its own.
    """
    def c(r):
        return f"c{r}{suffix}"

    g_sel = f"{group}, " if group else ""
    g_pts = f"p.{group}, " if group else ""
    g_join = f"ON p.{group} = c.{group}" if group else "ON true"
    g_c = f"c.{group}, " if group else ""
    g_a = f"AND a.{group} = c.{group}" if group else ""
    parts = [
        f"""{c(0)} AS (
  SELECT {g_sel}j, lo + (hi - lo) * (2 * j + 1) / {2 * k}.0 AS c
  FROM (SELECT {g_sel}min({value}) AS lo, max({value}) AS hi FROM {points} {"GROUP BY " + group if group else ""})
  CROSS JOIN range({k}) t(j))"""
    ]
    for r in range(1, rounds + 1):
        parts.append(f"""a{r}{suffix} AS (
  SELECT {g_pts}p.country_code, p.{value} AS x,
         first(c.j ORDER BY (p.{value} - c.c) * (p.{value} - c.c), c.j) AS j
  FROM {points} p JOIN {c(r - 1)} c {g_join} GROUP BY {g_pts}p.country_code, p.{value})""")
        parts.append(f"""{c(r)} AS (
  SELECT {g_c}c.j, coalesce(avg(a.x), c.c) AS c
  FROM {c(r - 1)} c LEFT JOIN a{r}{suffix} a ON a.j = c.j {g_a} GROUP BY {g_c}c.j, c.c)""")
    parts.append(f"""labels{suffix} AS (
  SELECT {g_pts}p.country_code,
         CAST(first(c.j ORDER BY (p.{value} - c.c) * (p.{value} - c.c), c.j) AS INTEGER) AS cluster
  FROM {points} p JOIN {c(rounds)} c {g_join} GROUP BY {g_pts}p.country_code)""")
    return ",\n".join(parts)


def kmeans_features_ctes(points: str, values: list[str], k: int, rounds: int = 20) -> str:
    """The reproducible k-means over several feature columns (Euclidean distance);
    CTEs f0..f{rounds} hold the centres, ``labels`` the final assignment."""
    dist = " + ".join(f"(p.{v} - c.c_{i}) * (p.{v} - c.c_{i})" for i, v in enumerate(values))
    start = ", ".join(f"lo_{i} + (hi_{i} - lo_{i}) * (2 * j + 1) / {2 * k}.0 AS c_{i}" for i in range(len(values)))
    extremes = ", ".join(f"min({v}) AS lo_{i}, max({v}) AS hi_{i}" for i, v in enumerate(values))
    xs = ", ".join(f"p.{v} AS x_{i}" for i, v in enumerate(values))
    xs_group = ", ".join(f"p.{v}" for v in values)
    moved = ", ".join(f"coalesce(avg(a.x_{i}), c.c_{i}) AS c_{i}" for i in range(len(values)))
    parts = [f"""f0 AS (SELECT j, {start} FROM (SELECT {extremes} FROM {points}) CROSS JOIN range({k}) t(j))"""]
    for r in range(1, rounds + 1):
        parts.append(f"""g{r} AS (
  SELECT p.country_code, {xs}, first(c.j ORDER BY {dist}, c.j) AS j
  FROM {points} p CROSS JOIN f{r - 1} c GROUP BY p.country_code, {xs_group})""")
        parts.append(f"""f{r} AS (
  SELECT c.j, {moved}
  FROM f{r - 1} c LEFT JOIN g{r} a ON a.j = c.j GROUP BY c.j, {", ".join(f"c.c_{i}" for i in range(len(values)))})""")
    parts.append(f"""labels AS (
  SELECT p.country_code, CAST(first(c.j ORDER BY {dist}, c.j) AS INTEGER) AS cluster
  FROM {points} p CROSS JOIN f{rounds} c GROUP BY p.country_code)""")
    return ",\n".join(parts)


def flagship_sql(select: str, indicator: str = "EN.POW.ACC.PC", k: int = 3,
                 measure: str = "scaled_value", extra_ctes: str = "") -> str:
    """``WITH`` prefix ending in ``tiers`` (pts + cluster), then ``select``."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"""WITH {current_panel_cte()},
{scaled_means_ctes(indicator)},
{kmeans_ctes('pts', measure, k)},
tiers AS (SELECT pts.*, labels.cluster FROM pts JOIN labels USING (country_code)){extra}
{select}"""
