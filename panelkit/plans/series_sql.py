"""Reference SQL for the series jobs."""

from panelkit.plans.sql_fragments import current_panel_cte

PANEL_HISTORY_SQL = """WITH winners AS (
  SELECT country_code, indicator_code, year, release_tag, value FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country_code, indicator_code, year, release_tag
      ORDER BY loaded_at DESC NULLS LAST, value DESC NULLS LAST, country_name DESC NULLS LAST,
               indicator_name DESC NULLS LAST) AS rn
    FROM observations
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL) WHERE rn = 1),
starts AS (
  SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS starts FROM winners
  WINDOW w AS (PARTITION BY country_code, indicator_code, year ORDER BY release_tag NULLS FIRST))
SELECT country_code, indicator_code, year, value, release_tag AS valid_from,
       lead(release_tag) OVER (PARTITION BY country_code, indicator_code, year ORDER BY release_tag NULLS FIRST) AS valid_to
FROM starts WHERE starts"""

# Every year is matched with the nearest reported years at or before it, and at or after it.
FILL_PANEL_GAPS_SQL = f"""WITH {current_panel_cte()},
reported AS (SELECT country_code, indicator_code, year, value FROM panel WHERE isfinite(value)),
years AS (
  SELECT country_code, indicator_code, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year
  FROM reported GROUP BY country_code, indicator_code),
sides AS (
  SELECT y.*, max(r.year) FILTER (r.year <= y.year) AS before, min(r.year) FILTER (r.year >= y.year) AS after
  FROM years y JOIN reported r USING (country_code, indicator_code) GROUP BY ALL)
SELECT s.country_code, s.indicator_code, s.year,
       CASE WHEN before = after THEN b.value
            ELSE b.value + (a.value - b.value) * (s.year - before) / (after - before) END AS value,
       before <> after AS filled
FROM sides s
JOIN reported b ON b.country_code = s.country_code AND b.indicator_code = s.indicator_code AND b.year = before
JOIN reported a ON a.country_code = s.country_code AND a.indicator_code = s.indicator_code AND a.year = after"""

# Every row is joined with the earlier rows of its series.
TREND_BACKTEST_SQL = f"""WITH {current_panel_cte()},
rows AS (SELECT country_code, indicator_code, year, value FROM panel WHERE isfinite(value)),
forecasts AS (
  SELECT r.country_code, r.indicator_code, r.year, any_value(r.value) AS value, arg_max(b.value, b.year) AS last,
         avg(b.value) + covar_pop(b.value, b.year) / var_pop(b.year) * (r.year - avg(b.year)) AS trend
  FROM rows r JOIN rows b ON b.country_code = r.country_code AND b.indicator_code = r.indicator_code AND b.year < r.year
  GROUP BY r.country_code, r.indicator_code, r.year HAVING count(*) >= 2)
SELECT indicator_code, count(DISTINCT country_code) AS n_series, count(*) AS n_forecasts,
       avg(abs(trend - value)) AS mae_trend, avg(abs(last - value)) AS mae_last
FROM forecasts GROUP BY indicator_code"""
