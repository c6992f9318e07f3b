"""Reference SQL (DuckDB dialect) for the typed-history outputs.

Each constant restates one output over the landed tables (registered as
views under their names) with window functions and joins.  UTC dates are
taken with ``timezone('UTC', ts)`` so the session time zone does not matter.
"""

_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"

# Decimal text check used for prices, stake and emission.
_DECIMAL = r"regexp_full_match(trim({c}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _decimal(c: str) -> str:
    return f"CASE WHEN {_DECIMAL.format(c=c)} THEN TRY_CAST(trim({c}) AS DOUBLE) END"


_WINNER_ORDER = """block_number DESC NULLS LAST, ingested_at DESC NULLS LAST, incentive DESC NULLS LAST,
      stake DESC NULLS LAST, "timestamp" DESC NULLS LAST, hotkey DESC NULLS LAST, coldkey DESC NULLS LAST,
      emission DESC NULLS LAST, consensus DESC NULLS LAST, trust DESC NULLS LAST,
      validator_trust DESC NULLS LAST, dividends DESC NULLS LAST, active DESC NULLS LAST,
      validator_permit DESC NULLS LAST, axon DESC NULLS LAST"""

_WINNERS_CTE = f"""
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {_DAY} AS day,
      row_number() OVER (PARTITION BY {_DAY}, netuid, uid ORDER BY {_WINNER_ORDER}) AS rn
    FROM metagraph_history) WHERE rn = 1
)"""

_PRICES_CTE = f"""
prices AS (
  SELECT day, netuid, price, observations FROM (
    SELECT {_DAY} AS day, netuid, {_decimal('price')} AS price,
      count(*) OVER (PARTITION BY {_DAY}, netuid) AS observations,
      row_number() OVER (PARTITION BY {_DAY}, netuid
        ORDER BY "timestamp" DESC, ingested_at DESC, {_decimal('price')} DESC) AS rn
    FROM pool_history WHERE {_decimal('price')} IS NOT NULL) WHERE rn = 1
)"""

_PANEL_CTE = _WINNERS_CTE + "," + _PRICES_CTE + f""",
panel AS (
  SELECT w.day AS date, w.block_number AS block, w.netuid, w.uid, w.hotkey,
    ({_decimal('w.stake')} / 1e9) * coalesce(p.price, 1.0) AS stake_tao_value,
    ({_decimal('w.emission')} * 7200.0 / 1e9) * coalesce(p.price, 1.0) AS emission_daily_tao,
    w.incentive, w.consensus, coalesce(w.trust, 0.0) AS trust, coalesce(p.price, 1.0) AS alpha_price, w.active
  FROM winners w LEFT JOIN prices p ON p.day = w.day AND p.netuid = w.netuid
  WHERE {_decimal('w.stake')} IS NOT NULL AND {_decimal('w.emission')} IS NOT NULL
    AND w.incentive IS NOT NULL AND w.consensus IS NOT NULL AND w.hotkey IS NOT NULL
)"""


def _gini_nakamoto(source: str, keys: str, value: str, nakamoto: bool = True) -> str:
    """Gini (epsilon 1e-7) and optional 33% Nakamoto of ``value`` per ``keys`` over ``source``."""
    nk = f""",
    CAST(count(*) FILTER (WHERE running / total < CAST(0.33 AS DOUBLE)) + 1 AS BIGINT) AS nakamoto_33""" \
        if nakamoto else ""
    return f"""
ranked AS (
  SELECT {keys}, {value} AS x,
    row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS i,
    count(*) OVER (PARTITION BY {keys}) AS n,
    sum({value}) OVER (PARTITION BY {keys}) AS total,
    least(min({value}) OVER (PARTITION BY {keys}), 0) AS m,
    max({value}) OVER (PARTITION BY {keys}) AS top,
    sum({value}) OVER (PARTITION BY {keys} ORDER BY {value} DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM {source}
),
conc AS (
  SELECT {keys}, sum((2 * i - n - 1) * (x - m + 1e-7)) / (max(n) * sum(x - m + 1e-7)) AS gini,
    CAST(max(n) AS BIGINT) AS n, max(total) AS total, max(top) AS top{nk}
  FROM ranked GROUP BY {keys}
)"""


LATEST_MINER_PER_DAY_SQL = "WITH " + _WINNERS_CTE + """
SELECT day, netuid, uid, block_number, hotkey, coldkey, stake, emission, incentive, trust, active, ingested_at
FROM winners"""

LAST_PRICE_PER_DAY_SQL = "WITH " + _PRICES_CTE + "\nSELECT day, netuid, price, CAST(observations AS BIGINT) AS observations FROM prices"

DAILY_MINER_PANEL_SQL = "WITH " + _PANEL_CTE + "\nSELECT * FROM panel"

METAGRAPH_CLEAN_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY netuid, uid, block_number ORDER BY ingested_at DESC NULLS LAST,
    incentive DESC NULLS LAST, stake DESC NULLS LAST, "timestamp" DESC NULLS LAST, hotkey DESC NULLS LAST,
    coldkey DESC NULLS LAST, emission DESC NULLS LAST, consensus DESC NULLS LAST, trust DESC NULLS LAST,
    validator_trust DESC NULLS LAST, dividends DESC NULLS LAST, active DESC NULLS LAST,
    validator_permit DESC NULLS LAST, axon DESC NULLS LAST) AS rn
  FROM metagraph_history WHERE block_number IS NOT NULL) WHERE rn = 1"""

METAGRAPH_DUPLICATES_SQL = """
SELECT netuid, uid, block_number, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
  count(*) > 1 AS conflicting
FROM (SELECT netuid, uid, block_number, "timestamp", hotkey, coldkey, stake, emission, incentive, consensus,
        trust, validator_trust, dividends, active, validator_permit, axon, ingested_at, count(*) AS copies
      FROM metagraph_history WHERE block_number IS NOT NULL GROUP BY ALL)
GROUP BY netuid, uid, block_number HAVING sum(copies) > 1"""

SAMPLE_WINDOW_ROWS_SQL = """
WITH cal AS (
  SELECT CAST(t AS DATE) AS d FROM generate_series(TIMESTAMP '2025-02-13', TIMESTAMP '2025-08-12',
    INTERVAL 7 DAY) g(t)
)
SELECT c.d AS sample_date, m.* FROM metagraph_history m
JOIN cal c ON CAST(timezone('UTC', m."timestamp") AS DATE) = c.d"""

MINER_SNAPSHOTS_FROM_HISTORY_SQL = "WITH " + _PANEL_CTE + """
SELECT * FROM panel
WHERE netuid = 64 AND date >= DATE '2025-02-13' AND date < DATE '2025-08-13'
  AND (date - DATE '2025-02-13') % 7 = 0"""

SUBNET_CONCENTRATION_DAILY_SQL = "WITH " + _PANEL_CTE + """,
paying AS (
  SELECT date, netuid, incentive / sum(incentive) OVER (PARTITION BY date, netuid) AS share
  FROM panel WHERE incentive > 0 AND NOT isnan(incentive)
),""" + _gini_nakamoto("paying", "date, netuid", "share") + """
SELECT date, netuid, gini, nakamoto_33, n AS miner_count FROM conc"""

HERFINDAHL_DAILY_SQL = "WITH " + _PANEL_CTE + """,
shares AS (
  SELECT date, netuid, incentive / sum(incentive) OVER (PARTITION BY date, netuid) AS share
  FROM panel WHERE incentive > 0 AND NOT isnan(incentive)
)
SELECT date, netuid, sum(share * share) AS hhi, 1 / sum(share * share) AS effective_miners, count(*) AS miner_count
FROM shares GROUP BY date, netuid"""

EVENT_COMPARISON_SQL = "WITH days AS (" + SUBNET_CONCENTRATION_DAILY_SQL + """),
sides AS (
  SELECT netuid, date >= DATE '2025-05-15' AS after, count(*) AS days, avg(gini) AS gini, var_samp(gini) AS v,
    avg(miner_count) AS miners
  FROM days GROUP BY ALL
)
SELECT netuid, coalesce(b.days, 0) AS days_before, coalesce(a.days, 0) AS days_after, b.gini AS gini_before,
  a.gini AS gini_after, a.gini - b.gini AS gini_change,
  CASE WHEN a.days > 1 AND b.days > 1 THEN (a.gini - b.gini) / nullif(sqrt(b.v / b.days + a.v / a.days), 0) END AS t_value,
  b.miners AS miners_before, a.miners AS miners_after
FROM (FROM sides WHERE NOT after) b FULL JOIN (FROM sides WHERE after) a USING (netuid)"""

STAKE_CONCENTRATION_DAILY_SQL = "WITH " + _PANEL_CTE + """,
holders AS (SELECT date, stake_tao_value FROM panel WHERE stake_tao_value > 0 AND NOT isnan(stake_tao_value)),
""" + _gini_nakamoto("holders", "date", "stake_tao_value") + """
SELECT date, gini, nakamoto_33, n AS holders, total AS total_stake FROM conc"""

OWNER_INCENTIVE_GINI_SQL = "WITH " + _WINNERS_CTE + """,
owners AS (
  SELECT day, coldkey, sum(incentive) AS s FROM winners
  WHERE incentive > 0 AND NOT isnan(incentive) AND coldkey IS NOT NULL GROUP BY day, coldkey
),
shares AS (SELECT day, s / sum(s) OVER (PARTITION BY day) AS share FROM owners),
""" + _gini_nakamoto("shares", "day", "share", nakamoto=False) + """
SELECT day, gini, n AS owner_count, top AS top_owner_share FROM conc"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH rows AS (
  SELECT 'metagraph_history' AS table_name, {_DAY} AS day,
    epoch_us(ingested_at) - epoch_us("timestamp") AS delay FROM metagraph_history
  UNION ALL
  SELECT 'pool_history', {_DAY}, epoch_us(ingested_at) - epoch_us("timestamp") FROM pool_history
)
SELECT table_name, day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE delay > 86400000000) AS BIGINT) AS late_rows,
  CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM rows GROUP BY table_name, day"""

UNKNOWN_SUBNETS_SQL = """
SELECT table_name, netuid, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'metagraph_history' AS table_name, netuid FROM metagraph_history
  UNION ALL SELECT 'pool_history', netuid FROM pool_history
  UNION ALL SELECT 'api_pages', netuid FROM api_pages
) t WHERE netuid IS NOT NULL AND netuid NOT IN (SELECT netuid FROM subnets WHERE netuid IS NOT NULL)
GROUP BY table_name, netuid"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'metagraph_history' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM metagraph_history
UNION ALL SELECT 'pool_history', CAST(count(*) AS BIGINT) FROM pool_history
UNION ALL SELECT 'api_pages', CAST(count(*) AS BIGINT) FROM api_pages
UNION ALL SELECT 'registry_records', CAST(count(*) AS BIGINT) FROM registry_records
UNION ALL SELECT 'subnets', CAST(count(*) AS BIGINT) FROM subnets"""

COLUMN_MAX_SQL = """
SELECT max(incentive) FILTER (WHERE NOT isnan(incentive)) AS max_incentive,
  max(consensus) FILTER (WHERE NOT isnan(consensus)) AS max_consensus,
  max(trust) FILTER (WHERE NOT isnan(trust)) AS max_trust
FROM metagraph_history"""

SLOT_HOTKEY_CHANGES_SQL = """
WITH seen AS (
  SELECT netuid, uid, CAST(count(DISTINCT hotkey) AS BIGINT) AS hotkeys, min("timestamp") AS first_seen,
    max("timestamp") AS last_seen
  FROM metagraph_history GROUP BY netuid, uid
),
ordered AS (
  SELECT netuid, uid, hotkey,
    lag(hotkey) OVER (PARTITION BY netuid, uid ORDER BY block_number, "timestamp", hotkey) AS prev
  FROM metagraph_history WHERE hotkey IS NOT NULL AND block_number IS NOT NULL
),
changes AS (
  SELECT netuid, uid, CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> hotkey) AS BIGINT) AS changes
  FROM ordered GROUP BY netuid, uid
)
SELECT s.netuid, s.uid, s.hotkeys, coalesce(c.changes, 0) AS changes, s.first_seen, s.last_seen
FROM seen s LEFT JOIN changes c USING (netuid, uid)"""

SUBNET_OVERVIEW_SQL = "WITH " + _PANEL_CTE + """,
paying AS (
  SELECT date, netuid, incentive / sum(incentive) OVER (PARTITION BY date, netuid) AS share
  FROM panel WHERE incentive > 0 AND NOT isnan(incentive)
),""" + _gini_nakamoto("paying", "date, netuid", "share") + """,
per AS (
  SELECT netuid, CAST(count(*) AS BIGINT) AS days, avg(gini) AS mean_gini,
    max(nakamoto_33) AS max_nakamoto_33, arg_max(n, date) AS last_miner_count
  FROM conc GROUP BY netuid
)
SELECT p.netuid, s.name, s.symbol, p.days, p.mean_gini, p.max_nakamoto_33, p.last_miner_count
FROM per p LEFT JOIN subnets s USING (netuid)"""

# The streaming jobs end, once every row has arrived, with the batch results.
STREAM_LATEST_MINER_STATE_SQL = LATEST_MINER_PER_DAY_SQL
STREAM_LAST_PRICE_SQL = LAST_PRICE_PER_DAY_SQL
STREAM_SUBNET_CONCENTRATION_SQL = SUBNET_CONCENTRATION_DAILY_SQL
