"""Reference SQL for how indicators go together: plain joins of the panel, and of the tiers, with themselves."""

from panelkit.plans.sql_fragments import current_panel_cte
from panelkit.plans.tiers_sql import CLUSTER_ALL_INDICATORS_SQL

INDICATOR_CORRELATIONS_SQL = f"""WITH {current_panel_cte()},
rows AS (SELECT country_code, year, indicator_code, value FROM panel WHERE isfinite(value))
SELECT l.indicator_code AS left_code, r.indicator_code AS right_code, count(*) AS n,
       CASE WHEN min(l.value) < max(l.value) AND min(r.value) < max(r.value) THEN corr(l.value, r.value) END AS correlation
FROM rows l JOIN rows r USING (country_code, year) WHERE l.indicator_code < r.indicator_code GROUP BY ALL"""

INDICATOR_TIER_AGREEMENT_SQL = f"""WITH tiers AS ({CLUSTER_ALL_INDICATORS_SQL}),
common AS (
  SELECT l.indicator_code AS left_code, r.indicator_code AS right_code, country_code, l.cluster AS a, r.cluster AS b
  FROM tiers l JOIN tiers r USING (country_code) WHERE l.indicator_code < r.indicator_code),
agreeing AS (
  SELECT *, count(*) OVER (PARTITION BY left_code, right_code, a) - 1 AS same_a,
         count(*) OVER (PARTITION BY left_code, right_code, b) - 1 AS same_b,
         count(*) OVER (PARTITION BY left_code, right_code, a, b) - 1 AS same_ab
  FROM common)
SELECT left_code, right_code, count(*) AS n_economies, count(*) * (count(*) - 1) // 2 AS n_pairs,
       CAST(sum(same_a) // 2 AS BIGINT) AS same_left, CAST(sum(same_b) // 2 AS BIGINT) AS same_right,
       CAST(sum(same_ab) // 2 AS BIGINT) AS same_both, sum(same_ab) / (count(*) * (count(*) - 1)) AS share_both
FROM agreeing GROUP BY left_code, right_code HAVING count(*) > 1"""
