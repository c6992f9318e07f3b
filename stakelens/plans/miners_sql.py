"""Reference SQL (DuckDB dialect) for the weekly miner panel from saved pages.

The statements restate the panel rules with DuckDB's JSON functions over the
``api_pages`` view: copies dropped by response id, page chains cut at their
first stop, the latest miner request per (date, netuid), the highest block
per uid (earlier item on ties), coercion, last price seen, then the panel
measures.  ``json_type`` is NULL for a missing key and 'NULL' for JSON null.
"""

_DATES = """(SELECT CAST(t AS DATE) FROM generate_series(TIMESTAMP '2025-02-13', TIMESTAMP '2025-08-12',
    INTERVAL 7 DAY) g(t))"""


def _truthy(doc: str, path: str) -> str:
    t = f"json_type({doc}, '{path}')"
    return f"""(CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN false
      WHEN {t} = 'BOOLEAN' THEN CAST(json_extract_string({doc}, '{path}') AS BOOLEAN)
      WHEN {t} = 'VARCHAR' THEN length(json_extract_string({doc}, '{path}')) > 0
      WHEN {t} IN ('ARRAY', 'OBJECT') THEN json_array_length(json_extract({doc}, '{path}')) > 0
        OR (json_type({doc}, '{path}') = 'OBJECT' AND json_keys(json_extract({doc}, '{path}')) <> [])
      ELSE TRY_CAST(json_extract_string({doc}, '{path}') AS DOUBLE) <> 0 END)"""


_CHAINS_CTE = f"""
responses AS (
  SELECT * EXCLUDE (rn), CASE WHEN json_valid(body) THEN body END AS doc FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id) AS rn FROM api_pages) WHERE rn = 1
),
typed AS (
  SELECT *,
    endpoint = 'metagraph_history' AND status = 429 AS skipped,
    status = 200 AND coalesce(json_type(doc, '$.data') = 'ARRAY' AND json_array_length(doc, '$.data') > 0,
                              false) AS ok,
    row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) AS ord,
    min(fetched_at) OVER (PARTITION BY request_id) AS first_fetched_at
  FROM responses
),
flagged AS (
  SELECT *, NOT skipped AND NOT ok AS halt,
    ok AND NOT coalesce({_truthy('doc', '$.pagination.next_page')}, false) AS final
  FROM typed
),
stops AS (
  SELECT *, min(ord) FILTER (WHERE halt OR final) OVER (PARTITION BY request_id) AS stop_ord FROM flagged
),
steps AS (
  SELECT *, ok AND (stop_ord IS NULL OR ord <= stop_ord) AS kept FROM stops
),
kept_pages AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ord) AS seq FROM steps WHERE kept
),
items AS (
  SELECT request_id, endpoint, date, netuid, page, seq, first_fetched_at,
    generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS item
  FROM (SELECT *, json_extract(doc, '$.data[*]') AS arr FROM kept_pages)
)"""

_AUDIT_CTE = _CHAINS_CTE + """,
chosen AS (
  SELECT date, netuid, arg_max(request_id, first_fetched_at) AS request_id
  FROM (SELECT DISTINCT request_id, date, netuid, first_fetched_at FROM typed
        WHERE endpoint = 'metagraph_history')
  GROUP BY date, netuid
)"""


def _number(f: str) -> str:
    """A JSON number, a decimal number as text, or a boolean as 1 or 0."""
    t, text = f"json_type(item, '$.{f}')", f"trim(json_extract_string(item, '$.{f}'))"
    return f"""CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({text} AS DOUBLE)
      WHEN {t} = 'BOOLEAN' THEN CAST(CAST({text} AS BOOLEAN) AS DOUBLE)
      WHEN {t} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST({text} AS DOUBLE) END"""


def _measure(f: str) -> str:
    return f"CASE WHEN json_type(item, '$.{f}') IS NULL THEN 0.0 ELSE {_number(f)} END"


def _reason(f: str) -> str:
    t = f"json_type(item, '$.{f}')"
    return f"""CASE WHEN {t} = 'NULL' THEN 'null'
      WHEN {t} = 'VARCHAR' AND json_extract_string(item, '$.{f}') = '' THEN 'empty'
      WHEN {t} IS NULL OR ({_number(f)}) IS NOT NULL THEN NULL
      ELSE 'not_numeric' END"""


_TRUST = f"""CASE WHEN NOT {_truthy('item', '$.trust')} THEN 0.0
      ELSE {_number('trust')} END"""

_HOTKEY_REASON = """CASE WHEN json_type(item, '$.hotkey') = 'NULL' THEN 'null'
      WHEN json_type(item, '$.hotkey') IS NULL OR json_type(item, '$.hotkey') = 'OBJECT' THEN NULL
      ELSE 'not_object' END"""

PANEL_CTE = _AUDIT_CTE + f""",
miner_items AS (
  SELECT i.* FROM items i JOIN chosen c USING (request_id)
  WHERE i.date IN {_DATES} AND i.netuid = 64
),
miner_typed AS (
  SELECT date, netuid, seq, pos, CAST(item AS VARCHAR) AS item_text,
    TRY_CAST(json_extract_string(item, '$.uid') AS BIGINT) AS uid,
    TRY_CAST(json_extract_string(item, '$.block_number') AS BIGINT) AS block,
    TRY_CAST(json_extract_string(item, '$.active') AS BOOLEAN) AS active,
    {_measure('emission')} AS emission, {_measure('stake')} AS stake,
    {_measure('incentive')} AS incentive, {_measure('consensus')} AS consensus,
    {_TRUST} AS trust,
    CASE WHEN json_type(item, '$.hotkey') = 'OBJECT' THEN json_extract_string(item, '$.hotkey.ss58') END AS hotkey,
    coalesce(CASE WHEN {_reason('emission')} IS NOT NULL THEN 'emission' END,
             CASE WHEN {_reason('stake')} IS NOT NULL THEN 'stake' END,
             CASE WHEN {_reason('incentive')} IS NOT NULL THEN 'incentive' END,
             CASE WHEN {_reason('consensus')} IS NOT NULL THEN 'consensus' END,
             CASE WHEN ({_TRUST}) IS NULL THEN 'trust' END,
             CASE WHEN {_HOTKEY_REASON} IS NOT NULL THEN 'hotkey' END) AS failed_field,
    coalesce({_reason('emission')}, {_reason('stake')}, {_reason('incentive')}, {_reason('consensus')},
             CASE WHEN ({_TRUST}) IS NULL THEN 'not_numeric' END, {_HOTKEY_REASON}) AS failed_reason
  FROM miner_items
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, netuid, uid ORDER BY block DESC NULLS LAST, seq, pos) AS rn
    FROM miner_typed) WHERE rn = 1
),
price_items AS (
  SELECT date, TRY_CAST(json_extract_string(item, '$.netuid') AS BIGINT) AS item_netuid,
    first_fetched_at, seq, pos,
    {_measure('price')} AS price,
    CASE WHEN json_type(item, '$.price') IS NULL THEN 'missing_key' ELSE 'item' END AS source
  FROM items WHERE endpoint = 'pool_history' AND date IN {_DATES}
),
prices AS (
  SELECT date, item_netuid AS netuid,
    arg_max(price, (first_fetched_at, seq, pos)) FILTER (WHERE price IS NOT NULL) AS alpha_price,
    arg_max(source, (first_fetched_at, seq, pos)) FILTER (WHERE price IS NOT NULL) AS source,
    count(*) AS item_count
  FROM price_items GROUP BY date, item_netuid
),
panel AS (
  SELECT w.date, w.block, w.netuid, w.uid, w.hotkey,
    (w.stake / 1e9) * coalesce(p.alpha_price, 1.0) AS stake_tao_value,
    (w.emission * 7200.0 / 1e9) * coalesce(p.alpha_price, 1.0) AS emission_daily_tao,
    w.incentive, w.consensus, w.trust, coalesce(p.alpha_price, 1.0) AS alpha_price, w.active
  FROM winners w LEFT JOIN prices p ON p.date = w.date AND p.netuid = w.netuid
  WHERE w.failed_field IS NULL
),
paying AS (
  SELECT *, incentive / sum(incentive) OVER (PARTITION BY date) AS share
  FROM panel WHERE incentive > 0 AND NOT isnan(incentive)
),
normalized AS (
  SELECT *, sum(incentive) OVER (PARTITION BY date) AS total_daily_incentive, share * 1296.0 AS normalized_emission
  FROM paying
)"""


def gini_cte(source: str, keys: str, value: str) -> str:
    return f"""
ranked AS (
  SELECT {keys}, {value} AS x, row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS i,
    count(*) OVER (PARTITION BY {keys}) AS n, least(min({value}) OVER (PARTITION BY {keys}), 0) AS m
  FROM {source}
),
gini AS (
  SELECT {keys}, sum((2 * i - n - 1) * (x - m + 1e-7)) / (max(n) * sum(x - m + 1e-7)) AS gini,
    CAST(max(n) AS BIGINT) AS miner_count
  FROM ranked GROUP BY {keys}
)"""


PAGE_CHAIN_AUDIT_SQL = "WITH " + _AUDIT_CTE + """
SELECT s.request_id, any_value(s.endpoint) AS endpoint, any_value(s.date) AS date, any_value(s.netuid) AS netuid,
  CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE s.kept) AS BIGINT) AS pages_kept,
  CAST(coalesce(sum(json_array_length(s.doc, '$.data')) FILTER (WHERE s.kept), 0) AS BIGINT) AS items_kept,
  coalesce(any_value(CASE WHEN s.ord = s.stop_ord THEN CASE WHEN s.final THEN 'last_page'
             WHEN s.status <> 200 THEN 'status' ELSE 'empty' END END), 'exhausted') AS stop_reason,
  any_value(s.endpoint) = 'metagraph_history' AND coalesce(min(s.first_fetched_at) < any_value(l.arrival), false)
    AS superseded
FROM steps s LEFT JOIN (
  SELECT date, netuid, max(first_fetched_at) AS arrival FROM typed WHERE endpoint = 'metagraph_history' GROUP BY ALL
) l ON l.date IS NOT DISTINCT FROM s.date AND l.netuid IS NOT DISTINCT FROM s.netuid
GROUP BY s.request_id"""

MINER_SNAPSHOTS_SQL = "WITH " + PANEL_CTE + "\nSELECT * FROM panel"

# The rejected winners' keys, failing field and reason (the item text is
# re-serialized differently by the two engines, so it is left out here).
MINER_REJECT_REASONS = "WITH " + PANEL_CTE + """
SELECT date, netuid, uid, failed_field AS field, failed_reason AS reason
FROM winners WHERE failed_field IS NOT NULL"""

PRICE_PANEL_SQL = "WITH " + PANEL_CTE + f""",
keys AS (
  SELECT DISTINCT date, netuid FROM typed
  WHERE endpoint = 'metagraph_history' AND netuid IS NOT NULL AND date IN {_DATES}
  UNION SELECT d, 64 FROM (SELECT CAST(t AS DATE) AS d FROM generate_series(TIMESTAMP '2025-02-13',
    TIMESTAMP '2025-08-12', INTERVAL 7 DAY) g(t))
)
SELECT k.date, k.netuid, coalesce(p.alpha_price, 1.0) AS alpha_price,
  CASE WHEN p.alpha_price IS NULL THEN 'fallback' ELSE p.source END AS source,
  CAST(coalesce(p.item_count, 0) AS BIGINT) AS item_count
FROM keys k LEFT JOIN prices p ON p.date = k.date AND p.netuid = k.netuid"""

NORMALIZED_EMISSION_SQL = "WITH " + PANEL_CTE + """
SELECT date, block, netuid, uid, hotkey, stake_tao_value, emission_daily_tao, incentive, consensus, trust,
  alpha_price, active, total_daily_incentive, share AS network_share, normalized_emission FROM normalized"""

INCENTIVE_SHARE_SQL = "WITH " + PANEL_CTE + "\nSELECT date, netuid, uid, incentive, share FROM paying"

EMISSION_RECONCILIATION_SQL = "WITH " + PANEL_CTE + """
SELECT (SELECT avg(t) FROM (SELECT coalesce(sum(emission_daily_tao) FILTER (WHERE NOT isnan(emission_daily_tao)), 0.0)
          AS t FROM panel GROUP BY date)) AS raw_daily_mean,
       (SELECT avg(t) FROM (SELECT sum(normalized_emission) AS t FROM normalized GROUP BY date))
          AS normalized_daily_mean"""

EMISSION_VS_CAP_SQL = "WITH " + PANEL_CTE + """
SELECT date, sum(normalized_emission) AS normalized_total, 7200.0 AS network_max,
  sum(normalized_emission) <= 7200.0 AS under_cap
FROM normalized GROUP BY date"""

EMISSION_BUDGET_CHECK_SQL = "WITH " + PANEL_CTE + """
SELECT date, sum(normalized_emission) AS normalized_total, sum(normalized_emission) - 1296.0 AS deviation,
  abs(sum(normalized_emission) - 1296.0) <= 1e-6 * 1296.0 AS ok
FROM normalized GROUP BY date"""

DAILY_PANEL_TOTALS_SQL = "WITH " + PANEL_CTE + """
SELECT date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE incentive > 0 AND NOT isnan(incentive)) AS BIGINT) AS paying_miners,
  coalesce(sum(incentive) FILTER (WHERE incentive > 0 AND NOT isnan(incentive)), 0.0) AS total_incentive,
  coalesce(sum(emission_daily_tao) FILTER (WHERE NOT isnan(emission_daily_tao)), 0.0) AS raw_emission_total,
  coalesce(sum(stake_tao_value) FILTER (WHERE NOT isnan(stake_tao_value)), 0.0) AS total_stake
FROM panel GROUP BY date"""

DAILY_INCENTIVE_GINI_SQL = "WITH " + PANEL_CTE + "," + gini_cte("paying", "date", "share") + \
    "\nSELECT date, gini, miner_count FROM gini"

SUBNET_DAILY_GINI_SQL = "WITH " + PANEL_CTE + """,
subnet_paying AS (
  SELECT date, netuid, incentive / sum(incentive) OVER (PARTITION BY date, netuid) AS share
  FROM panel WHERE incentive > 0 AND NOT isnan(incentive)
),""" + gini_cte("subnet_paying", "date, netuid", "share") + "\nSELECT date, netuid, gini, miner_count FROM gini"

LOW_TRUST_MINER_GINI_SQL = "WITH " + PANEL_CTE + """,
low AS (
  SELECT date, incentive / sum(incentive) OVER (PARTITION BY date) AS share
  FROM panel WHERE incentive > 0 AND NOT isnan(incentive) AND trust < 0.05
),""" + gini_cte("low", "date", "share") + "\nSELECT date, gini, miner_count FROM gini"

EMISSION_GINI_DAILY_SQL = "WITH " + PANEL_CTE + """,
emitting AS (SELECT date, emission_daily_tao FROM panel WHERE emission_daily_tao > 0 AND NOT isnan(emission_daily_tao)),
""" + gini_cte("emitting", "date", "emission_daily_tao") + "\nSELECT date, gini, miner_count FROM gini"

# Resuming, merging newer responses, combining runs over disjoint slices and
# ingesting the responses as a stream all end with the one-shot panel.
MINER_SNAPSHOTS_RESUME_SQL = MINER_SNAPSHOTS_SQL
MINER_SNAPSHOTS_MERGE_SQL = MINER_SNAPSHOTS_SQL
PANEL_UNION_SQL = MINER_SNAPSHOTS_SQL
STREAM_PAGE_INGEST_SQL = MINER_SNAPSHOTS_SQL
