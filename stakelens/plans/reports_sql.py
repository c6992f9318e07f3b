"""Reference SQL (DuckDB dialect) for the reports that combine both flows.

Composed from the validator statements (weekly and daily concentration) and
the saved-pages statements (daily incentive Gini).
"""

from stakelens.plans import miners_sql, validators_sql

# The miner Gini statement, renamed so it sits beside the validator CTEs.
_MINER_GINI = miners_sql.gini_cte("paying", "date", "share").replace("ranked", "m_ranked").replace(
    "gini AS (", "miner_gini AS (")

_BOTH_CTE = validators_sql.WEEKLY_CTE + """,
vdays AS (
  SELECT CAST(t AS DATE) AS date FROM generate_series(
    (SELECT CAST(min(date) AS TIMESTAMP) FROM weekly), (SELECT CAST(max(date) AS TIMESTAMP) FROM weekly),
    INTERVAL 1 DAY) g(t)
),
vdaily AS (
  SELECT d.date, w.gini, w.entity_count, w.total_validators, w.nakamoto_33
  FROM vdays d ASOF JOIN weekly w ON d.date >= w.date
),""" + miners_sql.PANEL_CTE.lstrip() + "," + _MINER_GINI

MEAN_GINI_SQL = "WITH " + _BOTH_CTE + """
SELECT 'validators_daily' AS series, avg(gini) AS mean_gini, CAST(count(*) AS BIGINT) AS periods FROM vdaily
UNION ALL
SELECT 'miners', avg(gini), CAST(count(*) AS BIGINT) FROM miner_gini"""

GINI_TREND_SQL = "WITH " + _BOTH_CTE + """,
series AS (
  SELECT 'validators_daily' AS series, CAST(date - DATE '1970-01-01' AS DOUBLE) AS t, gini FROM vdaily
  UNION ALL SELECT 'miners', CAST(date - DATE '1970-01-01' AS DOUBLE), gini FROM miner_gini
)
SELECT series, CAST(count(*) AS BIGINT) AS periods,
  CASE WHEN count(*) >= 2 THEN regr_slope(gini, t) END AS slope_per_day,
  CASE WHEN count(*) >= 2 THEN regr_intercept(gini, t) + regr_slope(gini, t) * min(t) END AS intercept_first
FROM series GROUP BY series"""

GINI_PARTICIPATION_CORRELATION_SQL = "WITH " + _BOTH_CTE + """,
pairs AS (
  SELECT 'validators' AS series, gini, CAST(entity_count AS DOUBLE) AS x FROM weekly
  UNION ALL SELECT 'miners', gini, CAST(miner_count AS DOUBLE) FROM miner_gini
)
SELECT series, CAST(count(*) AS BIGINT) AS periods,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(gini) > 0 THEN corr(gini, x) END AS pearson_r,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(gini) > 0 THEN regr_slope(gini, x) END AS slope
FROM pairs GROUP BY series"""

CROSS_NETWORK_CONCENTRATION_SQL = "WITH " + _BOTH_CTE + """
SELECT coalesce(v.date, m.date) AS date, v.gini AS validator_gini, v.entity_count AS validator_entities,
  v.nakamoto_33 AS validator_nakamoto_33, m.gini AS miner_gini, m.miner_count
FROM vdaily v FULL OUTER JOIN miner_gini m ON v.date = m.date"""
