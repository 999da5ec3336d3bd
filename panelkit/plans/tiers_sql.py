"""Reference SQL for the tier jobs (defaults: EN.POW.ACC.PC, k = 3)."""

from panelkit.plans.sql_fragments import (
    current_panel_cte,
    flagship_sql,
    kmeans_ctes,
    kmeans_features_ctes,
    scaled_means_ctes,
)

CLUSTER_REPORT_SQL = flagship_sql(
    "SELECT country_code, country_name, mean_value, "
    "scaled_value, cluster FROM tiers")

CLUSTER_REPORT_SHIFTED_SQL = flagship_sql(
    "SELECT country_code, country_name, shifted_value, cluster FROM tiers",
    measure="shifted_value")

CLUSTER_REPORT_RAW_K4_SQL = flagship_sql(
    "SELECT country_code, country_name, mean_value, cluster, "
    "center FROM tiers JOIN centres USING (cluster)",
    k=4, measure="mean_value",
    extra_ctes="centres AS (SELECT cluster, avg(mean_value) AS center FROM tiers GROUP BY cluster)")

CLUSTER_TIER_SUMMARY_SQL = flagship_sql(
    "SELECT cluster, count(*) AS n_economies, min(mean_value) AS min_mean, "
    "max(mean_value) AS max_mean, avg(mean_value) AS avg_mean FROM tiers GROUP BY cluster")

CLUSTER_WCSS_SQL = flagship_sql(
    "SELECT cluster, count(*) AS n_economies, var_pop(mean_value) * count(*) AS wcss "
    "FROM tiers GROUP BY cluster")

CLUSTER_SCATTER_DATA_SQL = flagship_sql(
    "SELECT country_code, scaled_value AS x, cluster AS y FROM tiers")

PREVIEW_ROWS_SQL = flagship_sql(
    "SELECT CAST(row_number() OVER (ORDER BY country_code) AS INTEGER) AS position, country_code, "
    "mean_value, cluster FROM tiers ORDER BY country_code LIMIT 20")

SCAN_CLUSTER_REPORT_SQL = flagship_sql(
    "SELECT country_code, country_name, shifted_value AS measure, cluster FROM tiers",
    measure="shifted_value")

STANDARDIZE_SQL = f"""WITH {current_panel_cte()},
{scaled_means_ctes('EN.POW.ACC.PC')}
SELECT country_code, mean_value, scaled_value AS z FROM pts"""

SHIFT_BY_MEAN_RATIO_SQL = f"""WITH {current_panel_cte()},
{scaled_means_ctes('EN.POW.ACC.PC')}
SELECT country_code, mean_value, shifted_value AS shifted FROM pts"""

_COUNTRY_TIERS = f"""WITH {current_panel_cte()},
cpanel AS (
  SELECT * FROM panel
  WHERE country_code IN (SELECT country_code FROM countries WHERE is_aggregate = false)),
{scaled_means_ctes('EN.POW.ACC.PC', panel='cpanel')},
{kmeans_ctes('pts', 'scaled_value', 3)},
tiers AS (SELECT pts.*, labels.cluster FROM pts JOIN labels USING (country_code)),
named AS (SELECT t.*, c.short_name, c.region, c.income_group FROM tiers t JOIN countries c USING (country_code))"""

COUNTRY_TIERS_SQL = _COUNTRY_TIERS + """
SELECT country_code, short_name, region, income_group, mean_value,
       scaled_value, cluster
FROM named"""

REGION_TIER_PROFILE_SQL = _COUNTRY_TIERS + """
SELECT region, income_group, cluster, count(*) AS n_countries, avg(mean_value) AS avg_mean
FROM named GROUP BY region, income_group, cluster"""

CLUSTER_ALL_INDICATORS_SQL = f"""WITH {current_panel_cte()},
means AS (
  SELECT indicator_code, country_code, avg(value) AS mean_value
  FROM panel WHERE value IS NOT NULL GROUP BY indicator_code, country_code),
stats AS (
  SELECT indicator_code, avg(mean_value) AS m, stddev_samp(mean_value) AS s FROM means GROUP BY indicator_code),
pts AS (
  SELECT means.*, CASE WHEN s > 0 THEN (mean_value - m) / s ELSE 0.0 END AS scaled_value
  FROM means JOIN stats USING (indicator_code)),
{kmeans_ctes('pts', 'scaled_value', 3, group='indicator_code')}
SELECT indicator_code, country_code, mean_value,
       scaled_value, cluster
FROM pts JOIN labels USING (indicator_code, country_code)"""

_FEATURES = f"""WITH {current_panel_cte()},
means AS (
  SELECT country_code,
         avg(value) FILTER (WHERE indicator_code = 'EN.POW.ACC.PC') AS f0,
         avg(value) FILTER (WHERE indicator_code = 'EN.FUEL.CLN.PC') AS f1
  FROM panel WHERE value IS NOT NULL AND indicator_code IN ('EN.POW.ACC.PC', 'EN.FUEL.CLN.PC')
  GROUP BY country_code),
complete AS (SELECT * FROM means WHERE f0 IS NOT NULL AND f1 IS NOT NULL)"""

ASSEMBLE_FEATURES_SQL = _FEATURES + """
SELECT country_code, [f0, f1] AS features FROM complete"""

KMEANS_REPRODUCIBLE_SQL = _FEATURES + f""",
stats AS (SELECT avg(f0) AS m0, stddev_samp(f0) AS s0, avg(f1) AS m1, stddev_samp(f1) AS s1 FROM complete),
zpts AS (
  SELECT country_code,
         CASE WHEN s0 > 0 THEN (f0 - m0) / s0 ELSE 0.0 END AS z0,
         CASE WHEN s1 > 0 THEN (f1 - m1) / s1 ELSE 0.0 END AS z1
  FROM complete CROSS JOIN stats),
{kmeans_features_ctes('zpts', ['z0', 'z1'], 3)}
SELECT country_code, cluster FROM labels"""

CLUSTER_MAP_LAYERS_SQL = flagship_sql(
    """SELECT country_code AS location, country_name AS label, 'value' AS layer, mean_value AS z
FROM tiers
UNION ALL
SELECT country_code, country_name, 'cluster', CAST(cluster AS DOUBLE) FROM tiers""",
    k=4, measure="mean_value")
