"""Reference SQL for the trend jobs (datasets renewable, exhaustible, nuclear; holdout 2012)."""

from panelkit.plans.sql_fragments import current_panel_cte

_DATASETS = f"""WITH {current_panel_cte()},
routes(code, dataset, parts) AS (VALUES
  ('EN.GEN.HYD.PC', 'renewable', 2), ('EN.GEN.GAS.PC', 'renewable', 2),
  ('EN.GEN.COL.PC', 'exhaustible', 2), ('EN.GEN.OIL.PC', 'exhaustible', 2),
  ('EN.GEN.NUC.PC', 'nuclear', 1)),
ds AS (
  SELECT r.dataset, CASE WHEN p.year = 2012 THEN 'test' ELSE 'train' END AS split, p.country_code,
         min(p.country_name) AS country, p.year, avg(p.value) AS value
  FROM panel p JOIN routes r ON p.indicator_code = r.code
  WHERE p.value IS NOT NULL
  GROUP BY r.dataset, p.country_code, p.year
  HAVING count(*) = max(r.parts)),
idx AS (
  SELECT dataset, country_code,
         CAST(row_number() OVER (PARTITION BY dataset ORDER BY country_code) - 1 AS INTEGER) AS country_index
  FROM (SELECT DISTINCT dataset, country_code FROM ds)),
lp AS (
  SELECT ds.dataset, ds.split, ds.country_code, ds.year, ds.value AS label, ds.year - 2012 AS t, idx.country_index
  FROM ds JOIN idx USING (dataset, country_code))"""


def forecast_ctes(train_filter: str) -> str:
    """CTEs up to the fitted coefficients (coef), scored test rows and fit (n_test, r2)."""
    return _DATASETS + f""",
mom AS (
  SELECT dataset, count(*) AS n_train, avg(label) AS my, avg(t) AS ma, avg(country_index) AS mb,
         var_pop(t) AS va, var_pop(country_index) AS vb, covar_pop(t, country_index) AS cab,
         covar_pop(t, label) AS cay, covar_pop(country_index, label) AS cby
  FROM lp WHERE split = 'train' AND {train_filter} GROUP BY dataset),
model AS (
  SELECT dataset, n_train,
         CASE WHEN ok THEN (cay * vb - cby * cab) / (va * vb - cab * cab) END AS coef_year,
         CASE WHEN ok THEN (cby * va - cay * cab) / (va * vb - cab * cab) END AS coef_index, my, ma, mb, ok
  FROM (SELECT *, n_train >= 3 AND va * vb - cab * cab > 1e-10 * va * vb AS ok FROM mom)),
coef AS (
  SELECT dataset, n_train, coef_year, coef_index,
         CASE WHEN ok THEN my - coef_year * ma - coef_index * mb END AS intercept FROM model),
scored AS (
  SELECT lp.dataset, lp.country_code, lp.year, lp.label,
         coef.intercept + coef.coef_year * lp.t + coef.coef_index * lp.country_index AS prediction
  FROM lp LEFT JOIN coef USING (dataset) WHERE lp.split = 'test'),
fit AS (
  SELECT dataset, count(*) AS n_test, 1 - sum((label - prediction) * (label - prediction))
           / nullif(var_pop(label) * count(label), 0) AS r2
  FROM scored GROUP BY dataset),
names(dataset) AS (VALUES ('renewable'), ('exhaustible'), ('nuclear'))"""


TREND_FORECAST_SQL = forecast_ctes("true") + """
SELECT names.dataset, coalesce(n_train, 0) AS n_train, coalesce(n_test, 0) AS n_test,
       coef_year, coef_index, intercept,
       r2
FROM names LEFT JOIN coef USING (dataset) LEFT JOIN fit USING (dataset)"""

TREND_FORECAST_BEFORE_SQL = TREND_FORECAST_SQL.replace("split = 'train' AND true", "split = 'train' AND year < 2012")

PREDICT_LINEAR_SQL = forecast_ctes("true") + """
SELECT dataset, country_code, year, label, prediction FROM scored"""

BUILD_TREND_DATASETS_SQL = _DATASETS + """
SELECT dataset, split, country_code, country, year, value FROM ds"""

ENCODE_CATEGORY_SQL = _DATASETS + """
SELECT dataset, country_code, country_index FROM idx"""

LABELED_POINTS_SQL = _DATASETS + """
SELECT dataset, split, country_code, year, label, t, country_index FROM lp"""

BLEND_INDICATORS_SQL = f"""WITH {current_panel_cte()}
SELECT a.country_code, least(a.country_name, b.country_name) AS country_name, a.year,
       a.value AS left_value, b.value AS right_value, (a.value + b.value) / 2 AS value
FROM panel a JOIN panel b ON a.country_code = b.country_code AND a.year = b.year
WHERE a.indicator_code = 'EN.GEN.HYD.PC' AND b.indicator_code = 'EN.GEN.GAS.PC'
  AND a.value IS NOT NULL AND b.value IS NOT NULL"""

HOLDOUT_SPLIT_SQL = f"""WITH {current_panel_cte()}
SELECT country_code, country_name, year, value,
       CASE WHEN year = 2012 THEN 'test' ELSE 'train' END AS split
FROM panel WHERE indicator_code = 'EN.GEN.NUC.PC' AND value IS NOT NULL"""

HOLDOUT_SPLIT_BEFORE_SQL = HOLDOUT_SPLIT_SQL + " AND year <= 2012"

TREND_ECONOMY_EFFECTS_SQL = _DATASETS + """,
levels AS (
  SELECT dataset, country_code, count(*) FILTER (split = 'train') AS n_train, avg(year - 2012) FILTER (split = 'train') AS mt,
         avg(value) FILTER (split = 'train') AS my, max(value) FILTER (split = 'test') AS actual
  FROM ds GROUP BY dataset, country_code),
slopes AS (
  SELECT dataset, sum((year - 2012 - mt) * (value - my)) / nullif(sum((year - 2012 - mt) * (year - 2012 - mt)), 0) AS coef_year
  FROM ds JOIN levels USING (dataset, country_code) WHERE split = 'train' GROUP BY dataset),
effects AS (
  SELECT dataset, country_code, my - coef_year * mt AS effect, n_train, actual, coef_year FROM levels LEFT JOIN slopes USING (dataset)),
fits AS (
  SELECT dataset, 1 - sum((actual - effect) * (actual - effect)) / nullif(var_pop(actual) * count(*), 0) AS r2
  FROM effects WHERE actual IS NOT NULL AND effect IS NOT NULL GROUP BY dataset)
SELECT dataset, country_code, effect, n_train, actual, coef_year, r2 FROM effects LEFT JOIN fits USING (dataset)"""
