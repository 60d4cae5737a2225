"""Reference SQL (DuckDB dialect) stating what each query returns.

These are independent restatements of the queries in ``kerbside.plans.queries``
over the same tables, registered as views named ``meter_txns``, ``meter_files``,
``clean_txns``, ``clean_files`` and ``report_pointers``. They are used as tests: exact integer arithmetic in
micro-euros stands in for Spark's decimal arithmetic, and times are parsed with
``strptime`` behind the same shape check. The weekly queries fix the run date
2024-06-19 (reported week 10 to 16 June 2024).
"""

from __future__ import annotations

AS_OF = "2024-06-19"
WEEK_START = "2024-06-10"
WEEK_END = "2024-06-17"

# Shape of a valid day-first time text.
_SHAPE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}"


def _ts(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{_SHAPE}') THEN try_strptime({text}, '%d/%m/%Y %H:%M') END)"


def _day(text: str) -> str:
    return f"CAST({_ts(text)} AS DATE)"


def _week(day: str) -> str:
    return f"CAST(date_trunc('week', {day}) AS DATE)"


def _label(s: str) -> str:
    v = f"coalesce({s}, 0)"
    return (f"(CAST(CAST(floor({v} / 3600) AS BIGINT) AS VARCHAR) || ' h ' || "
            f"CAST(CAST(floor(({v} % 3600) / 60) AS BIGINT) AS VARCHAR) || ' m')")


def _micro(amount: str) -> str:
    """An amount in whole micro-euros, exact."""
    return f"CAST(CAST({amount} AS DECIMAL(18,6)) * 1000000 AS HUGEINT)"


def _half_up(total: str, n: str, unit_places: int, places: int) -> str:
    """total / n rounded half up to ``places``; total counts units of 10^-unit_places."""
    unit = 10 ** unit_places
    q = f"((2 * abs({total}) * {10 ** places} + CAST({n} AS HUGEINT) * {unit}) // (2 * CAST({n} AS HUGEINT) * {unit}))"
    return (f"(CASE WHEN {n} > 0 AND {total} IS NOT NULL THEN "
            f"CAST(sign({total}) * {q} AS DOUBLE) / {10 ** places} END)")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SILVER_CTE = f"""silver AS (
  SELECT
    CASE WHEN upper(payment_mean) = 'COINS' THEN 'Coins' WHEN upper(payment_mean) = 'CARD' THEN 'Card'
         ELSE payment_mean END AS payment_mean,
    origin, server_date AS server_time, meter_date AS terminal_date, meter_code AS terminal_code, amount,
    {_label('total_duration')} AS total_duration,
    {_label('paid_duration')} AS paid_duration,
    CAST(floor(total_duration / 60) AS BIGINT) AS total_duration_in_mins,
    CAST(floor(paid_duration / 60) AS BIGINT) AS paid_duration_in_mins,
    system_id, printed_id, zone_desc, circuit_desc, park_code, park_name AS park,
    meter_desc AS terminal_description, address, '' AS type, user_number AS user_type, end_date,
    free_duration, currency, card_trans_id AS banking_id, '' AS product_name, '' AS user_name
  FROM meter_txns)"""

STAGED_CTE = f"""staged AS (
  SELECT
    nullif(payment_mean, '') AS payment_method, nullif(origin, '') AS transaction_origin,
    {_ts("nullif(server_time, '')")} AS server_timestamp,
    {_ts("nullif(terminal_date, '')")} AS terminal_timestamp,
    terminal_code AS terminal_id, CAST(CAST(amount AS DECIMAL(18,6)) AS DECIMAL(10,2)) AS amount,
    CAST(total_duration_in_mins AS INTEGER) AS total_duration_minutes,
    CAST(paid_duration_in_mins AS INTEGER) AS paid_duration_minutes,
    system_id, printed_id, nullif(zone_desc, '') AS zone_name, nullif(circuit_desc, '') AS circuit_type,
    park_code AS park_id, nullif(park, '') AS park_name, nullif(terminal_description, '') AS terminal_description,
    nullif(type, '') AS transaction_type, nullif(address, '') AS address, user_type,
    {_ts("nullif(end_date, '')")} AS end_timestamp,
    free_duration AS free_duration_mins, nullif(currency, '') AS currency, nullif(banking_id, '') AS banking_id,
    nullif(product_name, '') AS product_name, nullif(user_name, '') AS user_name
  FROM silver
  WHERE system_id IS NOT NULL AND park_code IS NOT NULL AND terminal_code IS NOT NULL)"""

_FACT_MEASURES = f"""
    CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
    count(system_id) AS total_transactions,
    CAST({_half_up('sum(CAST(amount * 100 AS HUGEINT))', 'count(system_id)', 2, 2)} AS DECIMAL(14,2))
      AS avg_transaction_value,
    avg(total_duration_minutes) AS avg_duration_minutes,
    avg(paid_duration_minutes) AS avg_paid_duration_minutes,
    count(CASE WHEN payment_method = 'Coins' THEN 1 END) AS coins_transactions,
    count(CASE WHEN payment_method = 'Card' THEN 1 END) AS card_transactions"""

PARK_FACTS_CTE = f"""park_facts AS (
  SELECT CAST(terminal_timestamp AS DATE) AS transaction_date, park_id, park_name,{_FACT_MEASURES}
  FROM staged WHERE terminal_timestamp IS NOT NULL
  GROUP BY ALL)"""

TERMINAL_FACTS_CTE = f"""terminal_facts AS (
  SELECT CAST(terminal_timestamp AS DATE) AS transaction_date, terminal_id, park_id, park_name, zone_name,
         circuit_type, address,{_FACT_MEASURES}
  FROM staged WHERE terminal_timestamp IS NOT NULL
  GROUP BY ALL)"""

SPINE_CTE = """spine AS (
  SELECT CAST(unnest(generate_series(min(CAST(terminal_timestamp AS DATE)),
                                     max(CAST(terminal_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date_day
  FROM staged HAVING min(terminal_timestamp) IS NOT NULL)"""

DIM_DATES_CTE = """dim_dates AS (
  SELECT date_day AS date_id, CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
         CAST(day(date_day) AS INTEGER) AS day, CAST(isodow(date_day) AS INTEGER) AS day_of_week,
         CAST(quarter(date_day) AS INTEGER) AS quarter,
         CASE WHEN isodow(date_day) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type
  FROM spine)"""

DIM_PARKS_CTE = """dim_parks AS (SELECT DISTINCT park_id, park_name FROM staged)"""

DIM_TERMINALS_CTE = """dim_terminals AS (
  SELECT CAST(terminal_id AS VARCHAR) || '-' || CAST(park_id AS VARCHAR) AS terminal_pk, *
  FROM (SELECT DISTINCT terminal_id, park_id, terminal_description, address, zone_name, circuit_type FROM staged))"""


def _weekly_select(keys: str, where: str) -> str:
    return f"""SELECT {keys},
  CAST({_half_up('sum(' + _micro('amount') + ')', '1', 6, 2)} AS DOUBLE) AS total_revenue_eur,
  count(terminal_code) AS total_transactions,
  {_half_up('sum(' + _micro('amount') + ')', 'count(amount)', 6, 2)} AS avg_transaction_value_eur,
  {_half_up('sum(paid_duration_in_mins)', 'count(paid_duration_in_mins)', 0, 0)} AS avg_paid_duration_mins,
  count(CASE WHEN payment_mean = 'Card' THEN 1 END) AS card_transactions,
  count(CASE WHEN payment_mean = 'Coins' THEN 1 END) AS coin_transactions
FROM silver WHERE {where}
GROUP BY {keys}"""


SILVER_TRANSACTIONS_SQL = _with(SILVER_CTE) + "SELECT * FROM silver"

PARSED_TIMES_SQL = f"""SELECT system_id, source_file, {_ts('meter_date')} AS meter_ts, {_ts('server_date')} AS server_ts,
  {_ts('end_date')} AS end_ts, {_day('meter_date')} AS meter_day
FROM meter_txns"""

STABLE_CODES_SQL = """SELECT park_name, town,
  CAST(CAST(('0x' || substr(md5(town), 1, 4)) AS INTEGER) % 9000 + 1000 AS INTEGER) AS code
FROM (SELECT DISTINCT park_name,
        CASE WHEN starts_with(park_name, 'IRL_') THEN substr(park_name, 5) ELSE park_name END AS town
      FROM meter_txns WHERE park_name IS NOT NULL)"""

WEEK_BOUNDS_SQL = f"""SELECT as_of, week_start, week_start + 6 AS week_end, week_start + 7 AS next_start,
  'week_' || strftime(week_start, '%d%m%Y') || '_' || strftime(week_start + 6, '%d%m%Y') || '/' AS folder_name
FROM (SELECT as_of, CAST({_week('as_of')} - INTERVAL 7 DAY AS DATE) AS week_start
      FROM (SELECT {_day('meter_date')} AS as_of FROM meter_txns UNION SELECT DATE '{AS_OF}')
      WHERE as_of IS NOT NULL)"""

DURATION_LABELS_SQL = f"""SELECT seconds, CAST(floor(seconds / 60) AS BIGINT) AS minutes, {_label('seconds')} AS label
FROM (SELECT total_duration AS seconds FROM meter_txns UNION SELECT paid_duration FROM meter_txns)"""

NORMALIZED_PAYMENTS_SQL = """SELECT payment_mean AS raw,
  CASE WHEN upper(payment_mean) = 'COINS' THEN 'Coins' WHEN upper(payment_mean) = 'CARD' THEN 'Card'
       ELSE payment_mean END AS normalized,
  count(*) AS rows
FROM meter_txns GROUP BY payment_mean"""

WEEKLY_SUMMARY_SQL = _with(SILVER_CTE) + _weekly_select(
    "park", f"{_day('terminal_date')} >= DATE '{WEEK_START}' AND {_day('terminal_date')} < DATE '{WEEK_END}'"
) + "\nORDER BY total_revenue_eur DESC NULLS LAST, park ASC NULLS LAST"

SHIFTED_WEEK_SUMMARY_SQL = _with(SILVER_CTE) + _weekly_select(
    "park", f"{_day('terminal_date')} >= DATE '{WEEK_START}' + 1 AND {_day('terminal_date')} < DATE '{WEEK_END}' + 1"
) + "\nORDER BY total_revenue_eur DESC NULLS LAST, park ASC NULLS LAST"

WEEKLY_BACKFILL_SQL = _with(SILVER_CTE, f"""dated AS (
  SELECT *, {_week(_day('terminal_date'))} AS week_start FROM silver)""") + f"""SELECT week_start,
  'week_' || strftime(week_start, '%d%m%Y') || '_' || strftime(week_start + 6, '%d%m%Y') || '/' AS folder_name,
  park, total_revenue_eur, total_transactions, avg_transaction_value_eur, avg_paid_duration_mins,
  card_transactions, coin_transactions
FROM ({_weekly_select('week_start, park', 'week_start IS NOT NULL').replace('FROM silver', 'FROM dated')})"""

LATEST_REPORT_SQL = None  # filled below

STAGED_TRANSACTIONS_SQL = _with(SILVER_CTE, STAGED_CTE) + "SELECT * FROM staged"

DATE_SPINE_SQL = _with(SILVER_CTE, STAGED_CTE, SPINE_CTE) + "SELECT date_day FROM spine"

DIM_DATES_SQL = _with(SILVER_CTE, STAGED_CTE, SPINE_CTE, DIM_DATES_CTE) + "SELECT * FROM dim_dates"

DAILY_PAYMENT_FACTS_SQL = _with(SILVER_CTE, STAGED_CTE) + f"""SELECT CAST(terminal_timestamp AS DATE) AS transaction_date,
  payment_method, count(system_id) AS transaction_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
  CAST({_half_up('sum(CAST(amount * 100 AS HUGEINT))', 'count(amount)', 2, 2)} AS DECIMAL(14,2)) AS avg_amount,
  avg(total_duration_minutes) AS avg_duration_minutes
FROM staged WHERE payment_method IS NOT NULL GROUP BY ALL"""

DAILY_PARK_FACTS_SQL = _with(SILVER_CTE, STAGED_CTE, PARK_FACTS_CTE) + "SELECT * FROM park_facts"

DAILY_TERMINAL_FACTS_SQL = _with(SILVER_CTE, STAGED_CTE, TERMINAL_FACTS_CTE) + "SELECT * FROM terminal_facts"

DIM_PARKS_SQL = _with(SILVER_CTE, STAGED_CTE, DIM_PARKS_CTE) + "SELECT * FROM dim_parks"

DIM_TERMINALS_SQL = _with(SILVER_CTE, STAGED_CTE, DIM_TERMINALS_CTE) + "SELECT * FROM dim_terminals"

_STD_HEADER = ("['PARK_CODE','PARK_NAME','METER_DESC','ADDRESS','USER_NUMBER','END_DATE','FREE_DURATION',"
               "'CURRENCY','SERVER_DATE','METER_DATE','METER_CODE','AMOUNT','PAYMENT_MEAN','TOTAL_DURATION',"
               "'PAID_DURATION','SYSTEM_ID','PRINTED_ID','ZONE_DESC','CIRCUIT_DESC','ORIGIN','CARD_TRANS_ID']")

_NEGATIVE = "(coalesce(amount < 0, false) OR coalesce(total_duration < 0, false) OR coalesce(paid_duration < 0, false) OR coalesce(free_duration < 0, false))"
_PAID_OVER = "(paid_duration IS NOT NULL AND total_duration IS NOT NULL AND paid_duration > total_duration)"

INGEST_CHECKS_SQL = f"""WITH t AS (
  SELECT count(*) AS n,
    count(CASE WHEN system_id IS NOT NULL OR park_code IS NOT NULL OR meter_code IS NOT NULL THEN 1 END) AS any_ids,
    count(CASE WHEN {_NEGATIVE} THEN 1 END) AS negative,
    count(CASE WHEN {_PAID_OVER} THEN 1 END) AS over,
    count(CASE WHEN CASE WHEN upper(payment_mean) = 'COINS' THEN 'Coins' WHEN upper(payment_mean) = 'CARD' THEN 'Card'
                  ELSE payment_mean END IN ('COINS', 'CARD') THEN 1 END) AS raw
  FROM meter_txns),
f AS (SELECT count(CASE WHEN len(list_filter({_STD_HEADER}, lambda x: NOT list_contains(header, x))) > 0 THEN 1 END) AS bad FROM meter_files)
SELECT 'not_empty' AS rule, 'meter_txns' AS table_name, CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures FROM t
UNION ALL SELECT 'has_columns', 'meter_files', bad FROM f
UNION ALL SELECT 'any_ids', 'meter_txns', CASE WHEN any_ids > 0 THEN 0 ELSE 1 END FROM t
UNION ALL SELECT 'non_negative', 'meter_txns', negative FROM t
UNION ALL SELECT 'paid_not_over_total', 'meter_txns', over FROM t
UNION ALL SELECT 'no_raw_methods', 'meter_txns', raw FROM t"""
INGEST_CHECKS_SQL = f"SELECT rule, table_name, failures, failures = 0 AS passed FROM ({INGEST_CHECKS_SQL})"

SILVER_OUTPUT_CHECKS_SQL = _with(SILVER_CTE) + """SELECT rule, 'silver' AS table_name, failures, failures = 0 AS passed FROM (
  SELECT 'columns_equal' AS rule, CAST(0 AS BIGINT) AS failures
  UNION ALL SELECT 'not_empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM silver
  UNION ALL SELECT 'all_ids', CASE WHEN count(CASE WHEN system_id IS NOT NULL AND park_code IS NOT NULL
                                                 AND terminal_code IS NOT NULL THEN 1 END) > 0 THEN 0 ELSE 1 END FROM silver)"""

NULL_COUNTS_SQL = """SELECT column_name, null_rows, (SELECT count(*) FROM meter_txns) AS total_rows
FROM (UNPIVOT (SELECT """ + ", ".join(
    f"count(CASE WHEN {c} IS NULL THEN 1 END) AS {c}" for c in [
        "park_code", "park_name", "meter_desc", "address", "user_number", "end_date", "free_duration",
        "currency", "server_date", "meter_date", "meter_code", "amount", "payment_mean", "total_duration",
        "paid_duration", "system_id", "printed_id", "zone_desc", "circuit_desc", "origin", "card_trans_id",
        "source_file"]) + """ FROM meter_txns) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)"""

_CONTENT = ("park_code, park_name, meter_desc, address, user_number, end_date, free_duration, currency, "
            "server_date, meter_date, meter_code, amount, payment_mean, total_duration, paid_duration, "
            "system_id, printed_id, zone_desc, circuit_desc, origin, card_trans_id")

DUPLICATE_KEYS_SQL = f"""SELECT system_id, count(*) AS occurrences,
  count(DISTINCT ({_CONTENT})) AS versions
FROM meter_txns WHERE system_id IS NOT NULL GROUP BY system_id HAVING count(*) > 1"""

UNACCEPTED_VALUES_SQL = _with(SILVER_CTE) + """SELECT payment_mean, count(*) AS rows FROM silver
WHERE payment_mean IS NOT NULL AND payment_mean NOT IN ('Card', 'Coins') GROUP BY payment_mean"""

ORPHAN_KEYS_SQL = _with(SILVER_CTE, STAGED_CTE, DIM_PARKS_CTE, DIM_TERMINALS_CTE) + """SELECT terminal_pk, terminal_id, park_id
FROM dim_terminals t WHERE park_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_parks p WHERE p.park_id = t.park_id)"""

_BAD_DATE = f"(meter_date IS NOT NULL AND {_ts('meter_date')} IS NULL)"
_NO_IDS = "(system_id IS NULL AND park_code IS NULL AND meter_code IS NULL)"

ROW_RULE_VIOLATIONS_SQL = f"""SELECT rule, source_file, system_id, meter_date, amount, total_duration, paid_duration FROM (
  SELECT 'negative_value' AS rule, * FROM meter_txns WHERE {_NEGATIVE}
  UNION ALL SELECT 'paid_over_total', * FROM meter_txns WHERE {_PAID_OVER}
  UNION ALL SELECT 'no_ids', * FROM meter_txns WHERE {_NO_IDS}
  UNION ALL SELECT 'bad_meter_date', * FROM meter_txns WHERE {_BAD_DATE})"""

EXACT_DUPLICATE_ROWS_SQL = f"""SELECT system_id, source_file, meter_date, amount, count(*) AS copies
FROM meter_txns GROUP BY {_CONTENT}, source_file HAVING count(*) > 1"""

FACT_RECONCILIATION_SQL = _with(SILVER_CTE, STAGED_CTE, PARK_FACTS_CTE, TERMINAL_FACTS_CTE, """t AS (
  SELECT transaction_date, park_id, park_name, CAST(sum(total_revenue) AS DECIMAL(30,2)) AS terminal_revenue,
    sum(total_transactions) AS terminal_transactions, sum(coins_transactions) AS coins,
    sum(card_transactions) AS cards
  FROM terminal_facts GROUP BY ALL)""") + """SELECT p.transaction_date, p.park_id, p.park_name,
  p.total_revenue AS park_revenue, t.terminal_revenue, p.total_transactions AS park_transactions,
  CAST(t.terminal_transactions AS BIGINT) AS terminal_transactions,
  coalesce(p.coins_transactions = t.coins, false) AS coins_match,
  coalesce(p.card_transactions = t.cards, false) AS cards_match,
  (p.total_revenue IS NOT DISTINCT FROM t.terminal_revenue)
    AND coalesce(p.total_transactions = t.terminal_transactions, false)
    AND coalesce(p.coins_transactions = t.coins, false) AND coalesce(p.card_transactions = t.cards, false) AS matches
FROM park_facts p LEFT JOIN t ON p.transaction_date = t.transaction_date AND p.park_id = t.park_id
  AND p.park_name IS NOT DISTINCT FROM t.park_name"""

WEEKLY_DAILY_RECONCILIATION_SQL = _with(
    SILVER_CTE, STAGED_CTE, PARK_FACTS_CTE,
    "w AS (" + _weekly_select(
        "park", f"{_day('terminal_date')} >= DATE '{WEEK_START}' AND {_day('terminal_date')} < DATE '{WEEK_END}'") + ")",
    f"""d AS (SELECT park_name AS park, CAST(sum(total_revenue) AS DOUBLE) AS daily_revenue,
            sum(total_transactions) AS daily_transactions
          FROM park_facts WHERE transaction_date >= DATE '{WEEK_START}' AND transaction_date < DATE '{WEEK_END}'
          GROUP BY park_name)""") + """SELECT coalesce(w.park, d.park) AS park, w.total_revenue_eur AS weekly_revenue, d.daily_revenue,
  w.total_transactions AS weekly_transactions, CAST(d.daily_transactions AS BIGINT) AS daily_transactions,
  round(w.total_revenue_eur - d.daily_revenue, 2) AS revenue_gap
FROM w FULL OUTER JOIN d ON w.park IS NOT DISTINCT FROM d.park"""

IDLE_PARK_DAYS_SQL = _with(SILVER_CTE, STAGED_CTE, SPINE_CTE, DIM_DATES_CTE) + """SELECT p.park_id, s.date_id AS date_day, s.day_type
FROM (SELECT DISTINCT park_id FROM staged WHERE park_id IS NOT NULL) p, dim_dates s
WHERE NOT EXISTS (SELECT 1 FROM staged x WHERE x.park_id = p.park_id
                  AND CAST(x.terminal_timestamp AS DATE) = s.date_id)"""

TERMINAL_ATTRIBUTE_CONFLICTS_SQL = _with(SILVER_CTE, STAGED_CTE, DIM_TERMINALS_CTE) + """SELECT terminal_pk, count(*) AS versions,
  count(DISTINCT address) AS addresses, count(DISTINCT zone_name) AS zones, count(DISTINCT circuit_type) AS circuits
FROM dim_terminals GROUP BY terminal_pk HAVING count(*) > 1"""

PARK_NAME_VARIANTS_SQL = """SELECT park_code, park_name, rows, count(*) OVER (PARTITION BY park_code) AS variants FROM (
  SELECT park_code, park_name, count(*) AS rows FROM meter_txns
  WHERE park_code IS NOT NULL AND park_name IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY park_code) >= 2"""

PARK_CODE_MISMATCHES_SQL = """SELECT park_code, park_name, expected_code, rows FROM (
  SELECT park_code, park_name, count(*) AS rows,
    CAST(CAST(('0x' || substr(md5(CASE WHEN starts_with(park_name, 'IRL_') THEN substr(park_name, 5)
                                      ELSE park_name END), 1, 4)) AS INTEGER) % 9000 + 1000 AS INTEGER) AS expected_code
  FROM meter_txns WHERE park_code IS NOT NULL AND park_name IS NOT NULL GROUP BY park_code, park_name)
WHERE park_code <> expected_code"""

ZONE_CIRCUIT_DAILY_REVENUE_SQL = _with(SILVER_CTE, STAGED_CTE, TERMINAL_FACTS_CTE) + """SELECT transaction_date, zone_name, circuit_type,
  CAST(sum(total_revenue) AS DECIMAL(30,2)) AS revenue, CAST(sum(total_transactions) AS BIGINT) AS transactions,
  count(DISTINCT (terminal_id, park_id)) AS terminals
FROM terminal_facts GROUP BY ALL"""

REVENUE_BY_DAY_TYPE_SQL = _with(SILVER_CTE, STAGED_CTE, PARK_FACTS_CTE, SPINE_CTE, DIM_DATES_CTE) + f"""SELECT park_id, day_type, active_days, revenue, transactions,
  CAST({_half_up('CAST(revenue * 100 AS HUGEINT)', 'active_days', 2, 2)} AS DECIMAL(30,2)) AS avg_daily_revenue
FROM (SELECT f.park_id, d.day_type, count(DISTINCT f.transaction_date) AS active_days,
        CAST(sum(f.total_revenue) AS DECIMAL(30,2)) AS revenue, CAST(sum(f.total_transactions) AS BIGINT) AS transactions
      FROM park_facts f JOIN dim_dates d ON f.transaction_date = d.date_id GROUP BY ALL)"""

MONTHLY_PARK_REVENUE_SQL = _with(SILVER_CTE, STAGED_CTE, PARK_FACTS_CTE) + """SELECT park_id, CAST(year(transaction_date) AS INTEGER) AS year,
  CAST(month(transaction_date) AS INTEGER) AS month, CAST(sum(total_revenue) AS DECIMAL(30,2)) AS revenue,
  CAST(sum(total_transactions) AS BIGINT) AS transactions, count(DISTINCT transaction_date) AS active_days,
  CAST(sum(coins_transactions) AS BIGINT) AS coins, CAST(sum(card_transactions) AS BIGINT) AS cards
FROM park_facts GROUP BY ALL"""

HOURLY_TRANSACTION_PROFILE_SQL = _with(SILVER_CTE, STAGED_CTE) + """SELECT park_id, CAST(isodow(terminal_timestamp) AS INTEGER) AS day_of_week,
  CAST(hour(terminal_timestamp) AS INTEGER) AS hour, count(*) AS transactions,
  CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, avg(paid_duration_minutes) AS avg_paid_minutes
FROM staged WHERE terminal_timestamp IS NOT NULL GROUP BY ALL"""

TOP_TERMINALS_WEEKLY_SQL = _with(SILVER_CTE, STAGED_CTE, TERMINAL_FACTS_CTE, f"""wk AS (
  SELECT {_week('transaction_date')} AS week_start, park_id, terminal_id,
    CAST(sum(total_revenue) AS DECIMAL(30,2)) AS revenue, CAST(sum(total_transactions) AS BIGINT) AS transactions
  FROM terminal_facts GROUP BY ALL)""") + """SELECT week_start, park_id, CAST(rank AS INTEGER) AS rank, terminal_id, revenue, transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start, park_id ORDER BY revenue DESC, terminal_id ASC) AS rank
  FROM wk WHERE revenue IS NOT NULL) WHERE rank <= 5"""

PARK_REVENUE_TREND_SQL = _with(SILVER_CTE, STAGED_CTE, PARK_FACTS_CTE, f"""wk AS (
  SELECT park_id, {_week('transaction_date')} AS week_start, CAST(sum(total_revenue) AS DECIMAL(30,2)) AS revenue,
    CAST(sum(total_transactions) AS BIGINT) AS transactions
  FROM park_facts GROUP BY ALL)""") + f"""SELECT a.park_id, a.week_start, a.revenue, a.transactions, b.revenue AS prev_revenue,
  {_half_up('CAST((a.revenue - b.revenue) * 10000 AS HUGEINT)', 'CAST(b.revenue * 100 AS HUGEINT)', 0, 1)} AS change_pct
FROM wk a LEFT JOIN wk b ON a.park_id = b.park_id AND b.week_start = a.week_start - 7"""

FILE_HEADER_VALIDATION_SQL = f"""SELECT file_name,
  list_filter({_STD_HEADER}, lambda x: NOT list_contains(header, x)) AS missing,
  list_filter(header, lambda x: NOT list_contains({_STD_HEADER}, x)) AS extra,
  list_filter(header, lambda x: list_contains({_STD_HEADER}, x))
    <> list_filter({_STD_HEADER}, lambda x: list_contains(header, x)) AS reordered,
  len(list_filter({_STD_HEADER}, lambda x: NOT list_contains(header, x))) = 0 AS accepted
FROM meter_files"""

_POINTER = """pointers AS (
  SELECT written_at, body, name,
    try_strptime(regexp_extract(name, '^week_([0-9]{8})_([0-9]{8})/$', 1), '%d%m%Y')::DATE AS monday,
    try_strptime(regexp_extract(name, '^week_([0-9]{8})_([0-9]{8})/$', 2), '%d%m%Y')::DATE AS sunday
  FROM (SELECT written_at, body,
          CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.folder_name') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(body, '$.folder_name'), 'week_[0-9]{8}_[0-9]{8}/')
               THEN json_extract_string(body, '$.folder_name') END AS name
        FROM report_pointers)),
audit AS (
  SELECT written_at, body, coalesce(name IS NOT NULL AND isodow(monday) = 1 AND sunday = monday + 6, false) AS valid,
    name, monday
  FROM pointers)"""

POINTER_AUDIT_SQL = _with(_POINTER) + """SELECT written_at, valid, CASE WHEN valid THEN name END AS folder_name,
  CASE WHEN valid THEN monday END AS week_start,
  CASE WHEN valid THEN CAST(row_number() OVER (PARTITION BY valid, monday ORDER BY written_at) AS INTEGER) END AS write_number,
  written_at = (SELECT max(written_at) FROM report_pointers) AS in_force
FROM audit"""

READ_LATEST_SQL = _with(_POINTER) + """SELECT name AS folder_name, monday AS week_start, sunday AS week_end, written_at
FROM pointers WHERE written_at = (SELECT max(written_at) FROM report_pointers)
  AND name IS NOT NULL AND isodow(monday) = 1 AND sunday = monday + 6"""

LATEST_REPORT_SQL = _with(_POINTER, SILVER_CTE, """latest AS (
  SELECT monday FROM pointers WHERE written_at = (SELECT max(written_at) FROM report_pointers)
    AND name IS NOT NULL AND isodow(monday) = 1)""") + _weekly_select(
    "park", f"{_day('terminal_date')} >= (SELECT monday FROM latest) AND {_day('terminal_date')} < (SELECT monday FROM latest) + 7"
) + "\nORDER BY total_revenue_eur DESC NULLS LAST, park ASC NULLS LAST"

UNREPORTED_WEEKS_SQL = _with(_POINTER) + f"""SELECT week_start, count(*) AS rows FROM (
  SELECT {_week(_day('meter_date'))} AS week_start FROM meter_txns) w
WHERE week_start IS NOT NULL AND week_start NOT IN (SELECT monday FROM audit WHERE valid)
GROUP BY week_start"""

LATE_ARRIVALS_SQL = f"""SELECT week_start, park_code, count(*) AS late_rows,
  CAST({_half_up('sum(' + _micro('amount') + ')', '1', 6, 2)} AS DOUBLE) AS late_amount,
  CAST(max(floor(epoch_us(delivered_at - (week_start + INTERVAL 7 DAY + INTERVAL 8 HOUR)) / 86400000000)) AS INTEGER)
    AS max_delay_days
FROM (SELECT t.*, f.delivered_at, {_week(_day('t.meter_date'))} AS week_start
      FROM meter_txns t JOIN meter_files f ON t.source_file = f.file_name)
WHERE week_start IS NOT NULL AND delivered_at >= week_start + INTERVAL 7 DAY + INTERVAL 8 HOUR
GROUP BY week_start, park_code"""

FILE_LOAD_REPORT_SQL = f"""SELECT f.file_name, f.delivered_at, coalesce(r.rows, 0) AS rows, r.first_meter_ts, r.last_meter_ts,
  coalesce(r.bad_rows, 0) AS bad_rows
FROM meter_files f LEFT JOIN (
  SELECT source_file, count(*) AS rows, min({_ts('meter_date')}) AS first_meter_ts,
    max({_ts('meter_date')}) AS last_meter_ts,
    count(CASE WHEN {_NEGATIVE} OR {_PAID_OVER} OR {_NO_IDS} OR {_BAD_DATE} THEN 1 END) AS bad_rows
  FROM meter_txns GROUP BY source_file) r ON f.file_name = r.source_file"""

_TIE_BREAK = ", ".join(f"t.{c} DESC NULLS LAST" for c in _CONTENT.split(", ") if c != "system_id")

_MERGED = f"""merged_bronze AS (
  SELECT {_CONTENT}, source_file FROM (
    SELECT t.*, row_number() OVER (PARTITION BY t.system_id
                                   ORDER BY f.delivered_at DESC NULLS LAST, t.source_file DESC, {_TIE_BREAK}) AS rn
    FROM meter_txns t LEFT JOIN meter_files f ON t.source_file = f.file_name WHERE t.system_id IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT {_CONTENT}, source_file FROM meter_txns WHERE system_id IS NULL)"""

SILVER_MERGE_RESENT_SQL = _with(_MERGED, SILVER_CTE.replace("FROM meter_txns)", "FROM merged_bronze)")) + "SELECT * FROM silver"

CORRECTION_IMPACT_SQL = _with(
    _MERGED, SILVER_CTE,
    SILVER_CTE.replace("silver AS (", "merged AS (", 1).replace("FROM meter_txns)", "FROM merged_bronze)"),
    f"""a AS (SELECT {_week(_day('terminal_date'))} AS week_start, park_code, count(*) AS all_rows,
             {_half_up('sum(' + _micro('amount') + ')', '1', 6, 2)} AS all_revenue
          FROM silver WHERE {_day('terminal_date')} IS NOT NULL GROUP BY ALL)""",
    f"""m AS (SELECT {_week(_day('terminal_date'))} AS week_start, park_code, count(*) AS merged_rows,
             {_half_up('sum(' + _micro('amount') + ')', '1', 6, 2)} AS merged_revenue
          FROM merged WHERE {_day('terminal_date')} IS NOT NULL GROUP BY ALL)""") + """SELECT a.week_start, a.park_code, a.all_rows, coalesce(m.merged_rows, 0) AS merged_rows, a.all_revenue,
  m.merged_revenue, round(coalesce(a.all_revenue, 0) - coalesce(m.merged_revenue, 0), 2) AS difference
FROM a LEFT JOIN m ON a.week_start = m.week_start AND a.park_code IS NOT DISTINCT FROM m.park_code
WHERE a.all_revenue IS DISTINCT FROM m.merged_revenue OR a.all_rows <> coalesce(m.merged_rows, 0)"""

MODEL_CHECKS_SQL = _with(
    SILVER_CTE, STAGED_CTE, SPINE_CTE, DIM_DATES_CTE, DIM_PARKS_CTE, DIM_TERMINALS_CTE, PARK_FACTS_CTE,
    TERMINAL_FACTS_CTE,
    """pay AS (SELECT CAST(terminal_timestamp AS DATE) AS transaction_date, payment_method
              FROM staged WHERE payment_method IS NOT NULL GROUP BY ALL)""") + """SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'staged_transactions' AS model, 'system_id' AS column_name, 'not_null' AS test, count(CASE WHEN system_id IS NULL THEN 1 END) AS failures FROM staged
  UNION ALL SELECT 'staged_transactions', 'terminal_timestamp', 'not_null', count(CASE WHEN terminal_timestamp IS NULL THEN 1 END) FROM staged
  UNION ALL SELECT 'staged_transactions', 'amount', 'not_null', count(CASE WHEN amount IS NULL THEN 1 END) FROM staged
  UNION ALL SELECT 'staged_transactions', 'system_id', 'unique', count(*) FROM (
    SELECT system_id FROM staged WHERE system_id IS NOT NULL GROUP BY system_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_parks', 'park_id', 'not_null', count(CASE WHEN park_id IS NULL THEN 1 END) FROM dim_parks
  UNION ALL SELECT 'dim_parks', 'park_name', 'not_null', count(CASE WHEN park_name IS NULL THEN 1 END) FROM dim_parks
  UNION ALL SELECT 'dim_parks', 'park_id', 'unique', count(*) FROM (
    SELECT park_id FROM dim_parks WHERE park_id IS NOT NULL GROUP BY park_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_terminals', 'terminal_pk', 'not_null', count(CASE WHEN terminal_pk IS NULL THEN 1 END) FROM dim_terminals
  UNION ALL SELECT 'dim_terminals', 'terminal_id', 'not_null', count(CASE WHEN terminal_id IS NULL THEN 1 END) FROM dim_terminals
  UNION ALL SELECT 'dim_terminals', 'park_id', 'not_null', count(CASE WHEN park_id IS NULL THEN 1 END) FROM dim_terminals
  UNION ALL SELECT 'dim_terminals', 'terminal_description', 'not_null', count(CASE WHEN terminal_description IS NULL THEN 1 END) FROM dim_terminals
  UNION ALL SELECT 'dim_terminals', 'terminal_pk', 'unique', count(*) FROM (
    SELECT terminal_pk FROM dim_terminals WHERE terminal_pk IS NOT NULL GROUP BY terminal_pk HAVING count(*) > 1)
  UNION ALL SELECT 'dim_terminals', 'park_id', 'relationships', count(*) FROM dim_terminals t
    WHERE park_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_parks p WHERE p.park_id = t.park_id)
  UNION ALL SELECT 'dim_dates', 'date_id', 'not_null', count(CASE WHEN date_id IS NULL THEN 1 END) FROM dim_dates
  UNION ALL SELECT 'dim_dates', 'date_id', 'unique', count(*) FROM (
    SELECT date_id FROM dim_dates WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1)
  UNION ALL SELECT 'daily_payment_facts', 'transaction_date', 'not_null', count(CASE WHEN transaction_date IS NULL THEN 1 END) FROM pay
  UNION ALL SELECT 'daily_payment_facts', 'payment_method', 'not_null', count(CASE WHEN payment_method IS NULL THEN 1 END) FROM pay
  UNION ALL SELECT 'daily_payment_facts', 'payment_method', 'accepted_values', count(DISTINCT payment_method)
    FROM pay WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Coins', 'Card')
  UNION ALL SELECT 'daily_park_facts', 'transaction_date', 'not_null', count(CASE WHEN transaction_date IS NULL THEN 1 END) FROM park_facts
  UNION ALL SELECT 'daily_park_facts', 'park_id', 'not_null', count(CASE WHEN park_id IS NULL THEN 1 END) FROM park_facts
  UNION ALL SELECT 'daily_terminal_facts', 'transaction_date', 'not_null', count(CASE WHEN transaction_date IS NULL THEN 1 END) FROM terminal_facts
  UNION ALL SELECT 'daily_terminal_facts', 'terminal_id', 'not_null', count(CASE WHEN terminal_id IS NULL THEN 1 END) FROM terminal_facts)"""

_SILVER_TEXT = ["payment_mean", "origin", "server_time", "terminal_date", "total_duration", "paid_duration",
                "zone_desc", "circuit_desc", "park", "terminal_description", "address", "type", "end_date",
                "currency", "banking_id", "product_name", "user_name"]
_SILVER_ORDER = ["payment_mean", "origin", "server_time", "terminal_date", "terminal_code", "amount",
                 "total_duration", "paid_duration", "total_duration_in_mins", "paid_duration_in_mins", "system_id",
                 "printed_id", "zone_desc", "circuit_desc", "park_code", "park", "terminal_description", "address",
                 "type", "user_type", "end_date", "free_duration", "currency", "banking_id", "product_name",
                 "user_name"]

SILVER_ROUNDTRIP_SQL = _with(SILVER_CTE) + "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in _SILVER_TEXT else c for c in _SILVER_ORDER) + " FROM silver"

DISPLAY_EXPORT_SQL = _with(SILVER_CTE) + "SELECT " + ", ".join(
    f"CAST(NULL AS VARCHAR) AS {c}" if c in ("type", "product_name", "user_name") else c
    for c in _SILVER_ORDER) + " FROM silver"

_ACCEPTED_FILES = f"""accepted AS (
  SELECT file_name FROM meter_files
  WHERE len(list_filter({_STD_HEADER}, lambda x: NOT list_contains(header, x))) = 0)"""

SILVER_WITH_QUARANTINE_SQL = _with(
    _ACCEPTED_FILES,
    SILVER_CTE.replace("FROM meter_txns)", f"""FROM meter_txns
  WHERE source_file IN (SELECT file_name FROM accepted) AND NOT {_NEGATIVE} AND NOT {_PAID_OVER})""")
) + "SELECT * FROM silver"

SILVER_TO_WEEKLY_REPORT_SQL = WEEKLY_SUMMARY_SQL

SILVER_TO_STAR_SCHEMA_SQL = MODEL_CHECKS_SQL

PARK_CODE_COLLISIONS_SQL = """WITH towns AS (
  SELECT town, count(*) AS rows,
    CAST(CAST(('0x' || substr(md5(town), 1, 4)) AS INTEGER) % 9000 + 1000 AS INTEGER) AS code
  FROM (SELECT CASE WHEN starts_with(park_name, 'IRL_') THEN substr(park_name, 5) ELSE park_name END AS town
        FROM meter_txns WHERE park_name IS NOT NULL)
  GROUP BY town)
SELECT code, town, count(*) OVER (PARTITION BY code) AS towns_sharing, rows FROM towns
QUALIFY count(*) OVER (PARTITION BY code) > 1"""

CARD_ID_REUSE_SQL = f"""SELECT card_trans_id, count(DISTINCT system_id) AS transactions, count(*) AS rows,
  min({_ts('meter_date')}) AS first_meter_ts, max({_ts('meter_date')}) AS last_meter_ts
FROM meter_txns WHERE card_trans_id IS NOT NULL AND card_trans_id <> '' AND system_id IS NOT NULL
GROUP BY card_trans_id HAVING count(DISTINCT system_id) > 1"""

PARK_WEEKLY_UTILISATION_SQL = _with(SILVER_CTE, STAGED_CTE, f"""days AS (
  SELECT park_id, terminal_id, CAST(unnest(generate_series(min(CAST(terminal_timestamp AS DATE)),
    max(CAST(terminal_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS active_day
  FROM staged WHERE terminal_timestamp IS NOT NULL GROUP BY park_id, terminal_id)""", f"""active AS (
  SELECT {_week('active_day')} AS week_start, park_id, count(DISTINCT terminal_id) AS active_terminals,
    24 * count(*) AS active_hours FROM days GROUP BY ALL)""", f"""paid AS (
  SELECT {_week('terminal_timestamp')} AS week_start, park_id, sum(paid_duration_minutes) / 60.0 AS hours
  FROM staged WHERE terminal_timestamp IS NOT NULL GROUP BY ALL)""") + """SELECT week_start, park_id, active_terminals,
  active_hours, CAST(coalesce(hours, 0) AS DOUBLE) AS paid_hours,
  CAST(coalesce(hours, 0) AS DOUBLE) / active_hours AS utilisation
FROM active LEFT JOIN paid USING (week_start, park_id)"""

# The number of stays can only reach its peak when one begins or at midnight.
PEAK_OCCUPANCY_SQL = _with(
    _MERGED, SILVER_CTE.replace("FROM meter_txns)", "FROM merged_bronze)"), STAGED_CTE,
    """stays AS (SELECT park_id, terminal_timestamp AS s, end_timestamp AS e FROM staged
  WHERE end_timestamp > terminal_timestamp)""", """moments AS (
  SELECT park_id, s AS moment FROM stays UNION
  SELECT park_id, unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY))
  FROM stays)""", """running AS (SELECT park_id, moment, count(*) AS n FROM moments JOIN stays USING (park_id)
  WHERE s <= moment AND e > moment GROUP BY ALL)""") + """SELECT park_id, CAST(moment AS DATE) AS date_day, n AS peak_stays,
  moment AS peak_at
FROM running QUALIFY row_number() OVER (PARTITION BY park_id, date_day ORDER BY n DESC, moment) = 1"""

_ON_TIME = f"""on_time AS (
  SELECT t.* FROM clean_txns t JOIN clean_files f ON t.source_file = f.file_name
  WHERE f.delivered_at < {_week(_day('meter_date'))} + 7 + INTERVAL 8 HOUR)"""

# Tables whose rows all pass the gate, so every run sends its report.
WEEKLY_RUNS_REPLAY_SQL = WEEKLY_BACKFILL_SQL.replace("FROM meter_txns)", "FROM on_time)").replace(
    "WITH ", f"WITH {_ON_TIME},\n", 1)

REPORT_RESTATEMENT_SQL = f"""SELECT coalesce(s.week_start, c.week_start) AS week_start, coalesce(s.park, c.park) AS park,
  s.total_revenue_eur AS sent_revenue_eur, c.total_revenue_eur AS revenue_eur,
  s.total_transactions AS sent_transactions, c.total_transactions AS transactions
FROM ({WEEKLY_RUNS_REPLAY_SQL}) s
FULL JOIN ({WEEKLY_BACKFILL_SQL.replace("FROM meter_txns)", "FROM clean_txns)")}) c
  ON s.week_start = c.week_start AND s.park IS NOT DISTINCT FROM c.park
WHERE s.week_start IS NULL OR c.week_start IS NULL OR row(s.total_revenue_eur, s.total_transactions,
    s.avg_transaction_value_eur, s.avg_paid_duration_mins, s.card_transactions, s.coin_transactions)
  IS DISTINCT FROM row(c.total_revenue_eur, c.total_transactions, c.avg_transaction_value_eur,
    c.avg_paid_duration_mins, c.card_transactions, c.coin_transactions)"""

CONFORMED_STAR_SCHEMA_SQL = _with(
    _MERGED, SILVER_CTE.replace("FROM meter_txns)", "FROM merged_bronze)"), STAGED_CTE, """good AS (
  SELECT * FROM staged WHERE terminal_timestamp IS NOT NULL AND amount IS NOT NULL AND park_name IS NOT NULL
    AND terminal_description IS NOT NULL AND coalesce(payment_method, 'Card') IN ('Coins', 'Card'))""",
    """parks AS (SELECT park_id, park_name FROM good
  QUALIFY row_number() OVER (PARTITION BY park_id ORDER BY terminal_timestamp DESC, system_id DESC) = 1)""",
    """terminals AS (SELECT park_id, terminal_id, terminal_description, address, zone_name, circuit_type FROM good
  QUALIFY row_number() OVER (PARTITION BY park_id, terminal_id ORDER BY terminal_timestamp DESC, system_id DESC) = 1)""",
    f"""facts AS (SELECT CAST(terminal_timestamp AS DATE) AS transaction_date, park_id, terminal_id,{_FACT_MEASURES}
  FROM good GROUP BY ALL)""") + """SELECT transaction_date, park_id, terminal_id, park_name, terminal_description, address,
  zone_name, circuit_type, total_revenue, total_transactions, avg_transaction_value, avg_duration_minutes,
  avg_paid_duration_minutes, coins_transactions, card_transactions
FROM facts JOIN terminals USING (park_id, terminal_id) JOIN parks USING (park_id)"""

_MERGED_STAGED = (_MERGED, SILVER_CTE.replace("FROM meter_txns)", "FROM merged_bronze)"), STAGED_CTE)

_OUTAGES = """moments AS (SELECT DISTINCT park_id, terminal_id, terminal_timestamp AS s FROM staged WHERE s IS NOT NULL)""", """quiet AS (
  SELECT *, lead(s) OVER (PARTITION BY park_id, terminal_id ORDER BY s) AS u,
    date_diff('minute', s, coalesce(u, (SELECT max(s) FROM moments))) AS m FROM moments)""", """outages AS (
  SELECT park_id, terminal_id, s AS silent_from, u AS silent_until, m AS silent_minutes, max(m) OVER earlier AS usual_minutes
  FROM quiet WINDOW earlier AS (PARTITION BY park_id, terminal_id ORDER BY s
    RANGE BETWEEN INTERVAL 56 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
  QUALIFY count(*) OVER earlier >= 5 AND m > 3 * usual_minutes)"""

TERMINAL_OUTAGES_SQL = _with(SILVER_CTE, STAGED_CTE, *_OUTAGES) + "SELECT * FROM outages"

_STAYS_IN = """(SELECT {} FROM stays t WHERE t.park_id = o.park_id AND t.terminal_id <> o.terminal_id AND b < {} AND e > {})"""
_BEFORE, _UNTIL = "silent_from - to_minutes(silent_minutes)", "silent_from + to_minutes(silent_minutes)"

REVENUE_DURING_OUTAGES_SQL = _with(
    SILVER_CTE, STAGED_CTE, *_OUTAGES, _MERGED, SILVER_CTE.replace("FROM meter_txns)", "FROM merged_bronze)").replace("silver AS", "merged AS", 1),
    STAGED_CTE.replace("staged AS", "once AS", 1).replace("FROM silver", "FROM merged"),
    """stays AS (SELECT park_id, terminal_id, terminal_timestamp AS b, end_timestamp AS e, amount FROM once WHERE e > b)""") + f"""SELECT
  park_id, terminal_id, silent_from, {_STAYS_IN.format('count(*)', _UNTIL, 'silent_from')} AS other_stays,
  coalesce({_STAYS_IN.format('sum(amount)', _UNTIL, 'silent_from')}, 0) AS other_revenue,
  {_STAYS_IN.format('count(*)', 'silent_from', _BEFORE)} AS before_stays,
  coalesce({_STAYS_IN.format('sum(amount)', 'silent_from', _BEFORE)}, 0) AS before_revenue
FROM outages o"""

TERMINAL_HISTORY_SQL = _with(
    *_MERGED_STAGED, """moments AS (
  SELECT park_id, terminal_id, terminal_timestamp AS t,
    arg_max(row(terminal_description, address, zone_name, circuit_type), system_id) AS texts
  FROM staged WHERE t IS NOT NULL GROUP BY ALL)""", """changes AS (
  SELECT * FROM moments QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY park_id, terminal_id ORDER BY t))""", """versions AS (
  SELECT park_id, terminal_id, t AS valid_from, lead(t) OVER (PARTITION BY park_id, terminal_id ORDER BY t) AS valid_to, texts FROM changes)""") + """
SELECT CAST(terminal_timestamp AS DATE) AS transaction_date, s.park_id, s.terminal_id, valid_from, valid_to, texts[1] AS terminal_description,
  texts[2] AS address, texts[3] AS zone_name, texts[4] AS circuit_type, CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
  count(*) AS total_transactions
FROM staged s JOIN versions v ON s.park_id = v.park_id AND s.terminal_id = v.terminal_id
  AND terminal_timestamp >= valid_from AND (valid_to IS NULL OR terminal_timestamp < valid_to) GROUP BY ALL"""

DELIVERIES_AFTER_REPORT_SQL = f"""WITH pointers_seen AS ({POINTER_AUDIT_SQL}), landed AS (
  SELECT file_name, delivered_at, max(written_at) AS pointer_written_at
  FROM meter_files LEFT JOIN report_pointers ON written_at <= delivered_at GROUP BY ALL)
SELECT l.file_name, delivered_at, pointer_written_at, week_start, CASE WHEN week_start IS NOT NULL THEN count(source_file) END AS missed_rows,
  CASE WHEN week_start IS NOT NULL THEN CAST(round(coalesce(sum(CAST(amount AS DECIMAL(18,6))), 0), 2) AS DOUBLE) END AS missed_revenue
FROM landed l LEFT JOIN pointers_seen p ON written_at = pointer_written_at
  LEFT JOIN meter_txns ON source_file = l.file_name AND {_day('meter_date')} <= week_start + 6
GROUP BY l.file_name, delivered_at, pointer_written_at, week_start"""

REVENUE_SUBTOTALS_SQL = _with(SILVER_CTE, STAGED_CTE, TERMINAL_FACTS_CTE, """facts AS (
  SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM terminal_facts)""") + """SELECT month, park_id, zone_name, circuit_type,
  grouping(month) = 1 AS all_months, grouping(park_id) = 1 AS all_parks, grouping(zone_name) = 1 AS all_zones,
  grouping(circuit_type) = 1 AS all_circuits, CAST(sum(total_revenue) AS DECIMAL(30,2)) AS revenue,
  CAST(sum(total_transactions) AS BIGINT) AS transactions, count(DISTINCT terminal) AS terminals
FROM (SELECT *, row(park_id, terminal_id) AS terminal FROM facts) GROUP BY CUBE (month, park_id, zone_name, circuit_type)"""

_LEFT = "(SELECT * FROM meter_txns WHERE source_file NOT IN (SELECT file_name FROM meter_files WHERE delivery_week = DATE '2024-07-01'))"

WITHDRAW_DELIVERIES_SQL = _with(
    _MERGED, SILVER_CTE.replace("FROM meter_txns)", "FROM merged_bronze)"), _MERGED.replace("merged_bronze AS", "left_bronze AS").replace(
        "FROM meter_txns", f"FROM {_LEFT}"), SILVER_CTE.replace("silver AS", "left_silver AS", 1).replace("FROM meter_txns)", "FROM left_bronze)")) + """
SELECT CAST(sum(old) AS BIGINT) AS copies_before, CAST(sum(new) AS BIGINT) AS copies_after, COLUMNS(* EXCLUDE (old, new))
FROM (SELECT 1 AS old, 0 AS new, * FROM silver UNION ALL SELECT 0, 1, * FROM left_silver) GROUP BY ALL HAVING copies_before <> copies_after"""

# What counts at each close is worked out anew from all files delivered by then.
MONTHLY_REVENUE_LEDGER_SQL = f"""WITH closes AS (
  SELECT unnest(generate_series(date_trunc('month', min(delivered_at)), date_trunc('month', max(delivered_at)), INTERVAL 1 MONTH)) AS posted_month
  FROM meter_files), seen AS (
  SELECT posted_month, t.* FROM closes JOIN meter_files f ON delivered_at < posted_month + INTERVAL 1 MONTH JOIN meter_txns t ON source_file = file_name
  WHERE system_id IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY posted_month, system_id ORDER BY f.delivered_at DESC, t.source_file DESC, {_TIE_BREAK}) = 1), totals AS (
  SELECT posted_month, park_code AS park_id, date_trunc('month', {_ts('meter_date')}) AS revenue_month, count(*) AS n,
    coalesce(sum(CAST(CAST(amount AS DECIMAL(18,6)) AS DECIMAL(10,2))), 0) AS revenue
  FROM seen WHERE park_code IS NOT NULL AND meter_code IS NOT NULL AND {_ts('meter_date')} IS NOT NULL GROUP BY ALL), filled AS (
  SELECT posted_month, park_id, revenue_month, coalesce(n, 0) AS n, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT park_id, revenue_month FROM totals) CROSS JOIN closes LEFT JOIN totals USING (park_id, revenue_month, posted_month))
SELECT park_id, CAST(revenue_month AS DATE) AS revenue_month, CAST(posted_month AS DATE) AS posted_month,
  CAST(revenue - lag(revenue, 1, 0) OVER booked AS DECIMAL(30,2)) AS amount, n - lag(n, 1, 0) OVER booked AS transactions,
  posted_month > revenue_month AS is_adjustment
FROM filled WINDOW booked AS (PARTITION BY park_id, revenue_month ORDER BY posted_month) QUALIFY amount <> 0 OR transactions <> 0"""

RECOVERED_TRANSACTIONS_SQL = _with(SILVER_CTE, """pairs AS (
  SELECT terminal_description, any_value(park_code) AS p, any_value(terminal_code) AS t FROM silver
  WHERE park_code IS NOT NULL AND terminal_code IS NOT NULL AND terminal_description <> ''
  GROUP BY ALL HAVING count(DISTINCT (park_code, terminal_code)) = 1)""", """found AS (
  SELECT s.*, p, t, p IS NOT NULL AND coalesce(park_code, p) = p AND coalesce(terminal_code, t) = t AS recovered
  FROM silver s LEFT JOIN pairs USING (terminal_description)
  WHERE system_id IS NOT NULL AND (park_code IS NULL OR terminal_code IS NULL))""") + f"""SELECT system_id, terminal_description,
  CASE WHEN recovered THEN p ELSE park_code END AS park_id, CASE WHEN recovered THEN t ELSE terminal_code END AS terminal_id, recovered,
  {_day('terminal_date')} AS transaction_date, CAST(CAST(amount AS DECIMAL(18,6)) AS DECIMAL(10,2)) AS amount
FROM found"""

UNUSUAL_PARK_DAYS_SQL = _with(SILVER_CTE, STAGED_CTE, SPINE_CTE, PARK_FACTS_CTE, """days AS (
  SELECT p.park_id, date_day, coalesce(sum(total_revenue), 0) AS revenue
  FROM (SELECT DISTINCT park_id FROM park_facts) p CROSS JOIN spine LEFT JOIN park_facts f
    ON f.park_id = p.park_id AND transaction_date = date_day GROUP BY ALL)""", """usual AS (
  SELECT d.park_id, d.date_day, d.revenue, avg(b.revenue) AS mean, stddev_samp(b.revenue) AS spread
  FROM days d JOIN days b ON b.park_id = d.park_id AND b.date_day BETWEEN d.date_day - 56 AND d.date_day - 7
    AND (d.date_day - b.date_day) % 7 = 0 GROUP BY ALL HAVING count(*) = 8)""") + """SELECT
  park_id, date_day, CAST(revenue AS DECIMAL(30,2)) AS revenue, mean AS usual_revenue,
  CASE WHEN spread > 1e-9 THEN (revenue - mean) / spread END AS deviation
FROM usual WHERE abs(revenue - mean) > 3 * spread + 1e-9"""

# Query name -> reference SQL. Queries stamped with a load time are compared
# without that column (see ``STAMP_COLUMNS``).
REFERENCE_SQL = {
    "silver_transactions": SILVER_TRANSACTIONS_SQL,
    "parsed_times": PARSED_TIMES_SQL,
    "stable_codes": STABLE_CODES_SQL,
    "week_bounds": WEEK_BOUNDS_SQL,
    "duration_labels": DURATION_LABELS_SQL,
    "normalized_payments": NORMALIZED_PAYMENTS_SQL,
    "weekly_summary": WEEKLY_SUMMARY_SQL,
    "shifted_week_summary": SHIFTED_WEEK_SUMMARY_SQL,
    "weekly_backfill": WEEKLY_BACKFILL_SQL,
    "staged_transactions": STAGED_TRANSACTIONS_SQL,
    "date_spine": DATE_SPINE_SQL,
    "dim_dates": DIM_DATES_SQL,
    "dim_parks": DIM_PARKS_SQL,
    "dim_terminals": DIM_TERMINALS_SQL,
    "daily_payment_facts": DAILY_PAYMENT_FACTS_SQL,
    "daily_park_facts": DAILY_PARK_FACTS_SQL,
    "daily_terminal_facts": DAILY_TERMINAL_FACTS_SQL,
    "ingest_checks": INGEST_CHECKS_SQL,
    "silver_output_checks": SILVER_OUTPUT_CHECKS_SQL,
    "model_checks": MODEL_CHECKS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "unaccepted_values": UNACCEPTED_VALUES_SQL,
    "orphan_keys": ORPHAN_KEYS_SQL,
    "row_rule_violations": ROW_RULE_VIOLATIONS_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
    "fact_reconciliation": FACT_RECONCILIATION_SQL,
    "weekly_daily_reconciliation": WEEKLY_DAILY_RECONCILIATION_SQL,
    "idle_park_days": IDLE_PARK_DAYS_SQL,
    "terminal_attribute_conflicts": TERMINAL_ATTRIBUTE_CONFLICTS_SQL,
    "park_name_variants": PARK_NAME_VARIANTS_SQL,
    "park_code_mismatches": PARK_CODE_MISMATCHES_SQL,
    "zone_circuit_daily_revenue": ZONE_CIRCUIT_DAILY_REVENUE_SQL,
    "revenue_by_day_type": REVENUE_BY_DAY_TYPE_SQL,
    "monthly_park_revenue": MONTHLY_PARK_REVENUE_SQL,
    "hourly_transaction_profile": HOURLY_TRANSACTION_PROFILE_SQL,
    "top_terminals_weekly": TOP_TERMINALS_WEEKLY_SQL,
    "park_revenue_trend": PARK_REVENUE_TREND_SQL,
    "park_weekly_utilisation": PARK_WEEKLY_UTILISATION_SQL,
    "peak_occupancy": PEAK_OCCUPANCY_SQL,
    "file_header_validation": FILE_HEADER_VALIDATION_SQL,
    "pointer_audit": POINTER_AUDIT_SQL,
    "read_latest": READ_LATEST_SQL,
    "latest_report": LATEST_REPORT_SQL,
    "unreported_weeks": UNREPORTED_WEEKS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "file_load_report": FILE_LOAD_REPORT_SQL,
    "correction_impact": CORRECTION_IMPACT_SQL,
    "park_code_collisions": PARK_CODE_COLLISIONS_SQL,
    "card_id_reuse": CARD_ID_REUSE_SQL,
    "silver_with_quarantine": SILVER_WITH_QUARANTINE_SQL,
    "silver_to_weekly_report": SILVER_TO_WEEKLY_REPORT_SQL,
    "weekly_runs_replay": WEEKLY_RUNS_REPLAY_SQL,
    "report_restatement": REPORT_RESTATEMENT_SQL,
    "conformed_star_schema": CONFORMED_STAR_SCHEMA_SQL,
    "terminal_outages": TERMINAL_OUTAGES_SQL,
    "revenue_during_outages": REVENUE_DURING_OUTAGES_SQL,
    "terminal_history": TERMINAL_HISTORY_SQL,
    "deliveries_after_report": DELIVERIES_AFTER_REPORT_SQL,
    "revenue_subtotals": REVENUE_SUBTOTALS_SQL,
    "unusual_park_days": UNUSUAL_PARK_DAYS_SQL,
    "withdraw_deliveries": WITHDRAW_DELIVERIES_SQL,
    "monthly_revenue_ledger": MONTHLY_REVENUE_LEDGER_SQL,
    "recovered_transactions": RECOVERED_TRANSACTIONS_SQL,
}

# Columns that carry the run's load time and so differ between runs.
STAMP_COLUMNS = {"load_timestamp", "loaded_at"}
