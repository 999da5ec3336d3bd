"""Reference SQL for the further panel analyses."""

from panelkit.plans.sql_fragments import current_panel_cte, kmeans_ctes

INDICATOR_TREND_BY_ECONOMY_SQL = f"""WITH {current_panel_cte()}
SELECT indicator_code, country_code, n_years, first_year, last_year,
       mean_value, slope
FROM (
  SELECT indicator_code, country_code, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
         avg(value) AS mean_value,
         CASE WHEN var_pop(CAST(year AS DOUBLE)) > 0 THEN regr_slope(value, CAST(year AS DOUBLE)) END AS slope
  FROM panel WHERE value IS NOT NULL GROUP BY indicator_code, country_code)"""

RELEASE_REVISION_SUMMARY_SQL = f"""WITH per_release AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country_code, indicator_code, year, release_tag
      ORDER BY loaded_at DESC NULLS LAST, value DESC NULLS LAST, country_name DESC NULLS LAST,
               indicator_name DESC NULLS LAST) AS rn
    FROM observations
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL) WHERE rn = 1),
marked AS (
  SELECT indicator_code, release_tag,
         lag(release_tag) OVER w IS NOT NULL AND value IS DISTINCT FROM lag(value) OVER w AS revised,
         CASE WHEN lag(release_tag) OVER w IS NOT NULL THEN abs(value - lag(value) OVER w) END AS change
  FROM per_release
  WINDOW w AS (PARTITION BY country_code, indicator_code, year ORDER BY release_tag))
SELECT indicator_code, release_tag, n_keys, n_revised, mean_abs_revision
FROM (
  SELECT indicator_code, release_tag, count(*) AS n_keys, count(*) FILTER (WHERE revised) AS n_revised,
         avg(change) FILTER (WHERE revised) AS mean_abs_revision
  FROM marked GROUP BY indicator_code, release_tag)"""

AREA_ROLLUP_CHECK_SQL = f"""WITH {current_panel_cte()},
means AS (
  SELECT country_code, avg(value) AS mean_value FROM panel
  WHERE indicator_code = 'EN.POW.ACC.PC' AND value IS NOT NULL GROUP BY country_code),
area_means AS (
  SELECT a.country_code AS parent_code, count(*) AS n_areas, avg(m.mean_value) AS areas_mean
  FROM means m JOIN areas a ON m.country_code = a.area_code GROUP BY a.country_code)
SELECT m.country_code, n_areas, m.mean_value AS country_mean, areas_mean,
       areas_mean - m.mean_value AS gap
FROM means m JOIN area_means am ON m.country_code = am.parent_code"""

LATEST_VALUES_SQL = f"""WITH {current_panel_cte()}
SELECT indicator_code, country_code, max(year) AS latest_year, arg_max(value, year) AS latest_value
FROM panel WHERE value IS NOT NULL GROUP BY indicator_code, country_code"""


def _period_tiers(period: str, condition: str) -> str:
    """CTEs tiering one period of EN.POW.ACC.PC; names are suffixed with the period."""
    body = f"""m_{period} AS (
  SELECT country_code, avg(value) AS mean_value FROM panel
  WHERE indicator_code = 'EN.POW.ACC.PC' AND value IS NOT NULL AND {condition} GROUP BY country_code),
s_{period} AS (SELECT avg(mean_value) AS m, stddev_samp(mean_value) AS s FROM m_{period}),
p_{period} AS (
  SELECT m_{period}.*, CASE WHEN s > 0 THEN (mean_value - m) / s ELSE 0.0 END AS scaled_value
  FROM m_{period} CROSS JOIN s_{period}),
{kmeans_ctes(f'p_{period}', 'scaled_value', 3, suffix=f'_{period}')}"""
    return body


TIER_TRANSITIONS_SQL = f"""WITH {current_panel_cte()},
{_period_tiers('before', 'year < 2012')},
{_period_tiers('after', 'year >= 2012')}
SELECT b.country_code, b.cluster AS tier_before, a.cluster AS tier_after, b.cluster <> a.cluster AS changed
FROM labels_before b JOIN labels_after a USING (country_code)"""

PEER_GROUP_AVERAGES_SQL = f"""WITH {current_panel_cte()},
members AS (
  SELECT country_code, 'all' AS group_kind, 'all' AS group_name FROM countries WHERE NOT is_aggregate
  UNION ALL SELECT country_code, 'region', region FROM countries WHERE NOT is_aggregate AND region IS NOT NULL
  UNION ALL SELECT country_code, 'income_group', income_group FROM countries WHERE NOT is_aggregate AND income_group IS NOT NULL)
SELECT indicator_code, year, group_kind, group_name,
       (SELECT count(*) FROM members n WHERE n.group_kind = m.group_kind AND n.group_name = m.group_name) AS n_members,
       count(*) AS n_countries, avg(value) AS mean_value, median(value) AS median_value
FROM panel JOIN members m USING (country_code) WHERE isfinite(value)
GROUP BY indicator_code, year, group_kind, group_name"""
