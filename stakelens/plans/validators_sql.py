"""Reference SQL (DuckDB dialect) for the validator-ownership outputs.

Each constant states one output directly over the landed tables, registered
as views under their names, with plain joins and window functions.  They are
independent restatements used to check the Spark jobs, not used by them.
"""

# Registry elements to (pos, entity_id, activation_epoch, exit_epoch).
# A missing epoch key means never (2^64 - 1), saturated to the BIGINT max.
_VALIDATORS_CTE = r"""
el AS (
  SELECT pos, CAST(record AS JSON) AS j FROM registry_records
),
obj AS (
  SELECT pos, CASE WHEN json_exists(j, '$.validator') THEN json_extract(j, '$.validator') ELSE j END AS v
  FROM el
),
validators AS (
  SELECT pos,
    CASE WHEN NOT json_exists(v, '$.withdrawal_credentials') THEN 'unknown'
         WHEN json_type(v, '$.withdrawal_credentials') = 'NULL' THEN NULL
         ELSE json_extract_string(v, '$.withdrawal_credentials') END AS entity_id,
    CASE WHEN NOT json_exists(v, '$.activation_epoch') THEN 9223372036854775807
         ELSE CAST(least(CAST(json_extract_string(v, '$.activation_epoch') AS HUGEINT),
                         9223372036854775807) AS BIGINT) END AS activation_epoch,
    CASE WHEN NOT json_exists(v, '$.exit_epoch') THEN 9223372036854775807
         ELSE CAST(least(CAST(json_extract_string(v, '$.exit_epoch') AS HUGEINT),
                         9223372036854775807) AS BIGINT) END AS exit_epoch
  FROM obj
)"""


def _snapshots_cte(start: str, end: str, step: str) -> str:
    return f"""
snapshots AS (
  SELECT CAST(t AS DATE) AS week,
         CAST(floor((epoch(t) - 1606824023) / 384) AS BIGINT) AS ep
  FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL {step}) g(t)
)"""


def _history_cte(start: str = "2024-08-24", end: str = "2025-02-22", step: str = "7 DAY") -> str:
    return _VALIDATORS_CTE + "," + _snapshots_cte(start, end, step) + """,
history AS (
  SELECT v.entity_id, CAST(count(*) AS BIGINT) AS validator_count, s.week
  FROM validators v JOIN snapshots s ON v.activation_epoch <= s.ep AND v.exit_epoch > s.ep
  WHERE v.entity_id IS NOT NULL
  GROUP BY s.week, v.entity_id
)"""


# Gini on ascending raw counts with epsilon 1e-7, and the 33% Nakamoto
# coefficient as the first position whose descending running share is at
# least 0.33.
WEEKLY_CTE = _history_cte() + """,
ranked AS (
  SELECT week, validator_count AS x,
    row_number() OVER (PARTITION BY week ORDER BY validator_count) AS i,
    count(*) OVER (PARTITION BY week) AS n,
    sum(validator_count) OVER (PARTITION BY week) AS total,
    least(min(validator_count) OVER (PARTITION BY week), 0) AS m,
    sum(validator_count) OVER (PARTITION BY week ORDER BY validator_count DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM history
),
weekly AS (
  SELECT week AS date,
    sum((2 * i - n - 1) * (x - m + 1e-7)) / (max(n) * sum(x - m + 1e-7)) AS gini,
    CAST(max(n) AS BIGINT) AS entity_count,
    CAST(max(total) AS BIGINT) AS total_validators,
    CAST(count(*) FILTER (WHERE CAST(running AS DOUBLE) / total < CAST(0.33 AS DOUBLE)) + 1 AS BIGINT)
      AS nakamoto_33
  FROM ranked GROUP BY week
)"""

VALIDATORS_SQL = "WITH " + _VALIDATORS_CTE + "\nSELECT pos, entity_id, activation_epoch, exit_epoch FROM validators"

ENTITY_HISTORY_SQL = "WITH " + _history_cte() + "\nSELECT entity_id, validator_count, week FROM history"

WEEKLY_CONCENTRATION_SQL = "WITH " + WEEKLY_CTE + "\nSELECT * FROM weekly"

DAILY_CONCENTRATION_SQL = "WITH " + WEEKLY_CTE + """,
days AS (
  SELECT CAST(t AS DATE) AS date FROM generate_series(
    (SELECT CAST(min(date) AS TIMESTAMP) FROM weekly), (SELECT CAST(max(date) AS TIMESTAMP) FROM weekly),
    INTERVAL 1 DAY) g(t)
)
SELECT d.date, w.gini, w.entity_count, w.total_validators, w.nakamoto_33
FROM days d ASOF JOIN weekly w ON d.date >= w.date"""

HEAD_DAILY_CONCENTRATION_SQL = "SELECT date, gini, entity_count, nakamoto_33 FROM (" \
    + DAILY_CONCENTRATION_SQL + ") ORDER BY date LIMIT 5"

NAKAMOTO_51_SQL = "WITH " + _history_cte() + """,
ranked AS (
  SELECT week, sum(validator_count) OVER (PARTITION BY week ORDER BY validator_count DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
    sum(validator_count) OVER (PARTITION BY week) AS total
  FROM history
)
SELECT week AS date,
  CAST(count(*) FILTER (WHERE CAST(running AS DOUBLE) / total < CAST(0.51 AS DOUBLE)) + 1 AS BIGINT) AS nakamoto_51
FROM ranked GROUP BY week"""

HISTORY_SUMMARY_SQL = "WITH " + _history_cte() + """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT entity_id) AS BIGINT) AS entities,
  CAST(count(DISTINCT week) AS BIGINT) AS weeks FROM history"""

FIRST_PERIODS_SQL = "WITH " + _history_cte() + """
SELECT week, CAST(count(*) AS BIGINT) AS rows FROM history GROUP BY week ORDER BY week LIMIT 10"""

ESTIMATED_REWARDS_SQL = "WITH " + _history_cte() + """
SELECT entity_id, CAST(sum(validator_count) AS BIGINT) AS validator_weeks,
  CAST(sum(validator_count) AS DOUBLE) * 1.0 AS estimated_rewards,
  CAST(sum(validator_count) AS DOUBLE) / (SELECT sum(validator_count) FROM history) AS reward_share
FROM history GROUP BY entity_id"""

TOP_ENTITIES_WEEKLY_SQL = "WITH " + _history_cte() + """,
ranked AS (
  SELECT week, entity_id, validator_count,
    row_number() OVER (PARTITION BY week ORDER BY validator_count DESC, entity_id) AS rank,
    CAST(validator_count AS DOUBLE) / sum(validator_count) OVER (PARTITION BY week) AS share
  FROM history
)
SELECT week, CAST(rank AS INTEGER) AS rank, entity_id, validator_count, share,
  sum(share) OVER (PARTITION BY week ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS cumulative_share
FROM ranked WHERE rank <= 10"""

ENTITY_WEEKLY_CHANGE_SQL = "WITH " + _history_cte() + """,
cal AS (SELECT week FROM snapshots),
pairs AS (
  SELECT c.week, h.entity_id FROM cal c JOIN history h ON h.week = c.week
  UNION
  SELECT c.week, h.entity_id FROM cal c JOIN history h ON h.week = c.week - INTERVAL 7 DAY
)
SELECT p.week, p.entity_id,
  CAST(coalesce(now.validator_count, 0) AS BIGINT) AS validator_count,
  CAST(coalesce(prev.validator_count, 0) AS BIGINT) AS previous_count,
  CAST(coalesce(now.validator_count, 0) - coalesce(prev.validator_count, 0) AS BIGINT) AS change,
  CASE WHEN coalesce(prev.validator_count, 0) = 0 THEN 'entered'
       WHEN coalesce(now.validator_count, 0) = 0 THEN 'exited'
       WHEN now.validator_count > prev.validator_count THEN 'grew'
       WHEN now.validator_count < prev.validator_count THEN 'shrank'
       ELSE 'same' END AS status
FROM pairs p
LEFT JOIN history now ON now.week = p.week AND now.entity_id = p.entity_id
LEFT JOIN history prev ON prev.week = p.week - INTERVAL 7 DAY AND prev.entity_id = p.entity_id
WHERE p.week > DATE '2024-08-24'"""

LORENZ_CURVE_WEEKLY_SQL = "WITH " + _history_cte() + """,
per_value AS (
  SELECT week, validator_count, count(*) AS entities, sum(validator_count) AS mass
  FROM history GROUP BY week, validator_count
)
SELECT week, validator_count,
  CAST(sum(entities) OVER w AS BIGINT) AS entities_at_or_below,
  CAST(sum(entities) OVER w AS DOUBLE) / sum(entities) OVER (PARTITION BY week) AS population_share,
  CAST(sum(mass) OVER w AS DOUBLE) / sum(mass) OVER (PARTITION BY week) AS validator_share
FROM per_value
WINDOW w AS (PARTITION BY week ORDER BY validator_count ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ACTIVE_VALIDATORS_AT_SQL = "WITH " + _VALIDATORS_CTE + """
SELECT entity_id, CAST(count(*) AS BIGINT) AS validator_count FROM validators
WHERE entity_id IS NOT NULL
  AND activation_epoch <= CAST(floor((epoch(TIMESTAMP '2025-02-22') - 1606824023) / 384) AS BIGINT)
  AND exit_epoch > CAST(floor((epoch(TIMESTAMP '2025-02-22') - 1606824023) / 384) AS BIGINT)
GROUP BY entity_id"""

VALIDATOR_DAILY_CONCENTRATION_SQL = "WITH " + WEEKLY_CTE.replace(
    "INTERVAL 7 DAY) g(t)", "INTERVAL 1 DAY) g(t)") + "\nSELECT * FROM weekly"

REGISTRY_DUPLICATES_SQL = r"""
WITH el AS (
  SELECT pos, record, CAST(record AS JSON) AS j FROM registry_records
), obj AS (
  SELECT pos, record,
    CASE WHEN json_exists(j, '$.validator') THEN json_extract(j, '$.validator') ELSE j END AS v
  FROM el
)
SELECT json_extract_string(v, '$.pubkey') AS pubkey, CAST(count(*) AS BIGINT) AS occurrences,
  count(DISTINCT record) = 1 AS identical, min(pos) AS first_pos
FROM obj WHERE json_extract_string(v, '$.pubkey') IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

HERFINDAHL_WEEKLY_SQL = "WITH " + _history_cte() + """
SELECT week AS date,
  sum(CAST(validator_count AS DOUBLE) * validator_count) / (CAST(sum(validator_count) AS DOUBLE) * sum(validator_count))
    AS hhi,
  (CAST(sum(validator_count) AS DOUBLE) * sum(validator_count)) / sum(CAST(validator_count AS DOUBLE) * validator_count)
    AS effective_entities,
  CAST(count(*) AS BIGINT) AS entity_count
FROM history GROUP BY week"""

REGISTRY_REJECTS_SQL = r"""
WITH el AS (
  SELECT pos, record, json_valid(record) AND json_type(CASE WHEN json_valid(record) THEN record END) = 'OBJECT'
    AS is_object FROM registry_records
), obj AS (
  SELECT pos, is_object,
    CASE WHEN NOT is_object THEN NULL
         WHEN json_exists(record, '$.validator') THEN json_extract(record, '$.validator')
         ELSE CAST(record AS JSON) END AS v
  FROM el
), checked AS (
  SELECT pos, is_object,
    list_bool_or([
      json_type(v, '$.' || f) IS NOT NULL AND NOT coalesce(
        (json_type(v, '$.' || f) = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.' || f), '[0-9]+'))
        OR json_type(v, '$.' || f) = 'UBIGINT'
        OR (json_type(v, '$.' || f) = 'BIGINT' AND TRY_CAST(json_extract_string(v, '$.' || f) AS BIGINT) >= 0), false)
      FOR f IN ['activation_epoch', 'exit_epoch']]) AS bad_epoch,
    json_type(v, '$.withdrawal_credentials') = 'NULL' AS null_entity
  FROM obj
)
SELECT pos, CASE WHEN NOT is_object THEN 'unparsable' WHEN bad_epoch THEN 'bad_epoch'
  WHEN null_entity THEN 'null_entity' END AS reason
FROM checked
WHERE NOT is_object OR bad_epoch OR coalesce(null_entity, false)"""

LAND_REGISTRY_SQL = "SELECT CAST(count(*) AS BIGINT) AS record_count FROM registry_records"

# Loading the document joined in position order gives every element at its
# 0-based index in that order.
REGISTRY_DOCUMENT_LOAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pos) - 1 AS BIGINT) AS pos, record FROM registry_records"""

# Extending a correct partial history gives the full history.
ENTITY_HISTORY_APPEND_SQL = ENTITY_HISTORY_SQL

ENTITY_HISTORY_MONTHLY_SQL = "WITH " + _history_cte("2021-01-01", "2025-02-01", "1 MONTH") + """
SELECT week AS month, entity_id, validator_count FROM history"""
