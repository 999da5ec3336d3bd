"""Reference SQL for the panel jobs, over the raw tables (default parameters)."""

from panelkit.plans.sql_fragments import current_panel_cte

_PANEL = f"WITH {current_panel_cte()}\n"
_PANEL_COLUMNS = "country_code, country_name, indicator_code, indicator_name, year, value, release_tag, loaded_at"

SCAN_INDICATORS_SQL = """SELECT country_name, country_code, indicator_name, indicator_code, year, value,
       release_tag, CAST(loaded_at AS TIMESTAMP) AS loaded_at FROM observations"""

INGEST_PANEL_SQL = _PANEL + f"SELECT {_PANEL_COLUMNS} FROM panel"

SELECT_INDICATOR_SQL = _PANEL + f"SELECT {_PANEL_COLUMNS} FROM panel WHERE indicator_code IN ('EN.POW.ACC.PC')"

QUARANTINE_REPORT_SQL = """SELECT o.country_name, o.country_code, o.indicator_name, o.indicator_code, o.year,
       o.value, o.release_tag, CAST(o.loaded_at AS TIMESTAMP) AS loaded_at,
       CASE
         WHEN o.country_code IS NULL OR o.indicator_code IS NULL OR o.year IS NULL THEN 'null_key'
         WHEN o.indicator_code NOT IN (SELECT indicator_code FROM indicator_catalog
                                       WHERE indicator_code IS NOT NULL) THEN 'unknown_indicator'
         WHEN o.country_code NOT IN (SELECT country_code FROM countries WHERE country_code IS NOT NULL
                                     UNION ALL SELECT area_code FROM areas WHERE area_code IS NOT NULL)
           THEN 'unknown_economy'
         WHEN isnan(o.value) OR isinf(o.value) THEN 'bad_value'
       END AS reason
FROM observations o
WHERE reason IS NOT NULL"""

SEARCH_INDICATORS_SQL = _PANEL + """SELECT indicator_code,
       min(indicator_name) FILTER (WHERE contains(lower(indicator_name), 'poverty')) AS indicator_name,
       count(*) AS n_rows
FROM panel GROUP BY indicator_code
HAVING bool_or(coalesce(contains(lower(indicator_name), 'poverty'), false))"""

PROJECT_OBSERVATIONS_SQL = _PANEL + """SELECT country_code, indicator_code, CAST(value AS DOUBLE) AS value
FROM panel WHERE indicator_code = 'PO.MORT.CRD'"""

SUM_COUNT_BY_KEY_SQL = _PANEL + """SELECT country_code, sum(value) AS total, count(value) AS n
FROM panel WHERE indicator_code = 'EN.POW.ACC.PC' GROUP BY country_code"""

MEAN_BY_KEY_SQL = _PANEL + """SELECT country_code, avg(value) AS mean_value
FROM panel WHERE indicator_code = 'EN.POW.ACC.PC' AND value IS NOT NULL GROUP BY country_code"""

COLUMN_STATS_SQL = _PANEL + """, means AS (
  SELECT country_code, avg(value) AS mean_value
  FROM panel WHERE indicator_code = 'EN.POW.ACC.PC' AND value IS NOT NULL GROUP BY country_code)
SELECT count(mean_value) AS n, avg(mean_value) AS mean, var_samp(mean_value) AS variance,
       stddev_samp(mean_value) AS sd
FROM means"""

ATTACH_ENTITY_NAMES_SQL = _PANEL + """SELECT country_code, min(country_name) AS country_name,
       avg(value) AS mean_value
FROM panel WHERE indicator_code = 'EN.POW.ACC.PC'
GROUP BY country_code HAVING count(value) > 0"""

DISTINCT_ENTITIES_SQL = """SELECT country_code, min(country_name) AS country_name,
       count(DISTINCT country_name) AS n_names
FROM observations GROUP BY country_code"""

NAME_CONFLICTS_SQL = """SELECT country_code,
       list_sort(list(DISTINCT country_name) FILTER (WHERE country_name IS NOT NULL)) AS names,
       count(*) AS n_rows
FROM observations GROUP BY country_code
HAVING count(DISTINCT country_name) > 1"""

ENTITY_COUNTS_SQL = _PANEL + """SELECT count(*) AS n_rows, count(DISTINCT country_code) AS n_economies,
       count(value) AS n_valued
FROM panel WHERE indicator_code = 'EN.POW.ACC.PC'"""

INDICATOR_COVERAGE_SQL = _PANEL + """SELECT indicator_code, min(indicator_name) AS indicator_name, count(*) AS n_rows,
       count(DISTINCT country_code) AS n_economies, count(*) FILTER (WHERE value IS NULL) AS n_null,
       min(year) AS first_year, max(year) AS last_year
FROM panel GROUP BY indicator_code"""

EXTRACT_INDICATOR_SERIES_SQL = _PANEL + """SELECT CAST(row_number() OVER (
         ORDER BY country_name ASC NULLS LAST, country_code, year) AS INTEGER) AS position,
       country_code, country_name AS country, year, value
FROM panel WHERE indicator_code = 'EN.POW.ACC.PC'"""

EXTRACT_INDICATORS_BY_NAME_SQL = _PANEL + """SELECT CAST(row_number() OVER (
         ORDER BY country_name ASC NULLS LAST, country_code, indicator_code, year) AS INTEGER) AS position,
       country_code, country_name AS country, indicator_code, year, value
FROM panel WHERE contains(lower(indicator_name), 'poverty')"""

DEATH_RATE_RANKING_SQL = _PANEL + """, means AS (
  SELECT country_code, avg(value) AS mean_value
  FROM panel WHERE indicator_code = 'PO.MORT.CRD' AND value IS NOT NULL GROUP BY country_code)
SELECT CAST(row_number() OVER (ORDER BY mean_value, country_code) AS INTEGER) AS position,
       country_code, mean_value
FROM means"""

PANEL_RELEASE_MERGE_SQL = """WITH usable AS (
  SELECT * FROM observations
  WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL),
per_release AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country_code, indicator_code, year, release_tag
      ORDER BY loaded_at DESC NULLS LAST, value DESC NULLS LAST, country_name DESC NULLS LAST,
               indicator_name DESC NULLS LAST) AS rn
    FROM usable) WHERE rn = 1),
changes AS (
  SELECT release_tag,
         lag(release_tag) OVER w IS NULL AS is_new,
         value IS DISTINCT FROM lag(value) OVER w AS differs
  FROM per_release
  WINDOW w AS (PARTITION BY country_code, indicator_code, year ORDER BY release_tag)),
tags AS (SELECT DISTINCT release_tag FROM usable)
SELECT t.release_tag,
       count(*) FILTER (WHERE c.is_new) AS inserted,
       count(*) FILTER (WHERE NOT c.is_new AND c.differs) AS revised,
       count(*) FILTER (WHERE NOT c.is_new AND NOT c.differs) AS unchanged
FROM tags t LEFT JOIN changes c USING (release_tag)
GROUP BY t.release_tag"""
