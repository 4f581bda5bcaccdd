"""Reference SQL for the named queries, in DuckDB's dialect, over views named after the tables.

Each constant states, independently of the Spark code, what one query returns
with its default parameters (audit date 2025-10-01). The test suite runs the
constant in DuckDB over the same parquet files and compares the rows with the
Spark result. Queries whose result is not fully determined (a capped scan that
may return any of several tied rows, approximate counts, written stores read
back through streaming) have no constant here.
"""

from __future__ import annotations

from parcel_audit.operators.tracking import LABEL_CREATED_DESCRIPTION
from parcel_audit.sources.tables import INVOICE_COLUMNS

AS_OF = "DATE '2025-10-01'"

# White space stripped from both ends: space, tab, LF, CR, VT, FF.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _date(x: str) -> str:
    """Stripped text as y-M-d, else month-first M/d/yyyy; a real date (year 1 or later) or NULL."""
    s = _strip(x)
    return (
        f"coalesce("
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND NOT starts_with({s}, '0000') "
        f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND NOT ends_with({s}, '/0000') "
        f"THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) END)"
    )


def _amount(x: str) -> str:
    """Stripped plain decimal text as DECIMAL(18,3), else NULL."""
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({s} AS DECIMAL(18,3)) END"


def _present(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} <> '')"


def _money(x: str) -> str:
    return f"CAST(round({x}, 2) AS DECIMAL(18,2))"


def _mean_money(x: str) -> str:
    """Exact mean of a DECIMAL(18,3) rounded half away from zero to cents (DuckDB's avg is a double)."""
    s = f"CAST(sum({x}) * 1000 AS HUGEINT)"
    n = f"count({x})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({s}) * ((abs({s}) + 5 * {n}) // (10 * {n})) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END"
    )


def _window(x: str, start: int, end: int) -> str:
    return f"{_date(x)} BETWEEN {AS_OF} - {start} AND {AS_OF} - {end}"


CANDIDATE_SHIPMENTS = f"""
SELECT DISTINCT tracking_number, account_number
FROM invoice_lines
WHERE starts_with(tracking_number, '1Z') AND length({_strip('tracking_number')}) > 0
  AND {_window('transaction_date', 89, 88)}
"""

DISTINCT_TRACKING = f"""
SELECT DISTINCT tracking_number FROM invoice_lines
WHERE tracking_number IS NOT NULL AND length({_strip('tracking_number')}) > 0
"""

DATASET_OVERVIEW = f"""
SELECT count(*) AS rows,
       count(DISTINCT tracking_number) AS tracking_numbers,
       count(DISTINCT invoice_number) AS invoices,
       count(DISTINCT sender_company_name) AS senders,
       count(DISTINCT receiver_company_name) AS receivers,
       {_money('sum(' + _amount('net_amount') + ')')} AS total_net
FROM invoice_lines WHERE {_present('tracking_number')}
"""

TOP_SENDERS = f"""
SELECT sender_company_name, count(*) AS lines, count(DISTINCT tracking_number) AS packages,
       {_money('sum(' + _amount('net_amount') + ')')} AS total_net
FROM invoice_lines WHERE {_present('sender_company_name')}
GROUP BY sender_company_name ORDER BY lines DESC, sender_company_name LIMIT 15
"""

TOP_LANES = f"""
SELECT sender_state, receiver_state, count(*) AS lines
FROM invoice_lines WHERE {_present('sender_state')} AND {_present('receiver_state')}
GROUP BY ALL ORDER BY lines DESC, sender_state, receiver_state LIMIT 20
"""

VALUE_FREQUENCIES = """
SELECT sender_state AS value, count(*) AS n FROM invoice_lines
GROUP BY sender_state ORDER BY n DESC, value NULLS LAST LIMIT 10
"""

CHARGE_TYPE_STATS = f"""
SELECT charge_description, count(*) AS lines,
       {_mean_money(_amount('net_amount'))} AS mean_net,
       {_money('sum(' + _amount('net_amount') + ')')} AS total_net
FROM invoice_lines WHERE {_present('charge_description')}
GROUP BY charge_description ORDER BY lines DESC, charge_description LIMIT 15
"""


def _amount_summary(col: str, where: str = "TRUE") -> str:
    a = _amount(col)
    return f"""
SELECT {_money(f'sum(x)')} AS total, {_mean_money('x')} AS mean,
       {_money('min(x)')} AS min_amount, {_money('max(x)')} AS max_amount, count(x) AS n
FROM (SELECT {a} AS x FROM invoice_lines) WHERE {where}
"""


NET_AMOUNT_SUMMARY = _amount_summary("net_amount")
INVOICE_AMOUNT_STATS = _amount_summary("invoice_amount", "x >= 0")

AMOUNT_HISTOGRAM = f"""
WITH x AS (SELECT {_amount('net_amount')} AS x FROM invoice_lines),
counts AS (
  SELECT CAST(least(floor((x - 0) / 2.0) + 1, 50) AS INTEGER) AS bin, count(*) AS n
  FROM x WHERE x BETWEEN 0 AND 100 GROUP BY 1)
SELECT b.bin, 0 + (b.bin - 1) * 2.0 AS bin_lo, 0 + b.bin * 2.0 AS bin_hi, coalesce(n, 0) AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)) b LEFT JOIN counts USING (bin)
"""

TOP_ACCOUNTS = f"""
SELECT account_number, count(*) AS lines, count(DISTINCT tracking_number) AS tracking_numbers
FROM invoice_lines WHERE {_present('account_number')}
GROUP BY account_number ORDER BY lines DESC, account_number LIMIT 20
"""

RECORDS_PER_DATE = """
SELECT transaction_date, CAST(NULL AS VARCHAR) AS shipment_date, count(*) AS lines,
       count(DISTINCT tracking_number) AS tracking_numbers
FROM invoice_lines GROUP BY transaction_date
"""

DISTINCT_DATES = "SELECT DISTINCT transaction_date FROM invoice_lines"

CURRENCY_SHARE = f"""
WITH c AS (SELECT invoice_currency_code, count(*) AS lines FROM invoice_lines
           WHERE {_present('invoice_currency_code')} GROUP BY 1)
SELECT invoice_currency_code, lines,
       CAST(round(CAST(lines AS DECIMAL(20,0)) * 100 / (SELECT sum(lines) FROM c), 2) AS DECIMAL(5,2)) AS pct
FROM c ORDER BY lines DESC, invoice_currency_code LIMIT 10
"""


def _completeness_rows() -> str:
    from parcel_audit.operators.quality import KEY_COLUMNS

    parts = []
    for c in KEY_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_present(c)}) AS valid, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE {c} = '') AS empties, "
            f"count(*) AS all_rows FROM invoice_lines"
        )
    return " UNION ALL ".join(parts)


COLUMN_COMPLETENESS = f"""
WITH p AS ({_completeness_rows()})
SELECT column_name, valid, nulls, empties, nulls + empties AS missing,
       CASE WHEN all_rows = 0 THEN NULL ELSE valid * 100.0 / all_rows END AS completeness_pct,
       CASE WHEN valid * 100.0 / all_rows >= 95 THEN 'Excellent' WHEN valid * 100.0 / all_rows >= 80 THEN 'Good'
            WHEN valid * 100.0 / all_rows >= 50 THEN 'Fair' ELSE 'Poor' END AS grade
FROM p
"""

COMPLETENESS_SUMMARY = f"""
WITH p AS ({_completeness_rows()}), q AS (SELECT valid * 100.0 / all_rows AS pct FROM p)
SELECT avg(pct) AS mean_pct, count(*) FILTER (WHERE pct >= 95) AS excellent_columns,
       count(*) FILTER (WHERE pct < 50) AS poor_columns FROM q
"""


def _missing_rows() -> str:
    from parcel_audit.operators.quality import KEY_COLUMNS

    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS total, "
        f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS missing FROM invoice_lines"
        for c in KEY_COLUMNS)


MISSING_COUNTS = f"SELECT column_name, total, missing, total - missing AS present FROM ({_missing_rows()})"

DUPLICATE_KEYS = f"""
SELECT count(*) FILTER (WHERE n > 1) AS duplicated_keys, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS duplicate_rows
FROM (SELECT invoice_number, count(*) AS n FROM invoice_lines WHERE {_present('invoice_number')} GROUP BY 1)
"""

INVALID_AMOUNTS = f"""
SELECT count(*) FILTER (WHERE {_present('net_amount')}) AS checked,
       count(*) FILTER (WHERE {_present('net_amount')} AND {_amount('net_amount')} IS NULL) AS invalid
FROM invoice_lines
"""

FUTURE_DATES = f"""
SELECT count(*) FILTER (WHERE d > {AS_OF}) AS future_rows, count(d) AS parsed_rows
FROM (SELECT {_date('transaction_date')} AS d FROM invoice_lines)
"""

LOAD_AUDIT = """
SELECT count(*) AS rows, min(import_time) AS min_import_time, max(import_time) AS max_import_time,
       min(_extracted_at) AS min_extracted_at, max(_extracted_at) AS max_extracted_at,
       count(DISTINCT _load_id) AS loads, count(DISTINCT _source_table) AS source_tables,
       count(DISTINCT _row_id) AS row_ids
FROM invoice_lines
"""

LOAD_SUMMARY = f"""
SELECT count(*) AS rows,
       min(transaction_date) FILTER (WHERE {_present('transaction_date')}) AS min_date,
       max(transaction_date) FILTER (WHERE {_present('transaction_date')}) AS max_date,
       count(*) FILTER (WHERE {_present('tracking_number')}) AS tracking_rows,
       count(DISTINCT tracking_number) FILTER (WHERE {_present('tracking_number')}) AS distinct_tracking
FROM invoice_lines
"""

RAW_DATE_STATS = f"""
SELECT min(transaction_date) AS min_text, max(transaction_date) AS max_text,
       count(DISTINCT transaction_date) AS distinct_values, count(*) AS rows
FROM invoice_lines WHERE {_present('transaction_date')}
"""

DATE_COVERAGE = f"""
WITH b AS (SELECT min(d) AS min_date, max(d) AS max_date
           FROM (SELECT {_date('transaction_date')} AS d FROM invoice_lines WHERE starts_with(tracking_number, '1Z')))
SELECT min_date, max_date, CAST({AS_OF} - min_date AS INTEGER) AS oldest_age,
       CAST({AS_OF} - max_date AS INTEGER) AS newest_age,
       CAST({AS_OF} - 89 AS DATE) AS window_start, CAST({AS_OF} - 88 AS DATE) AS window_end,
       coalesce(min_date <= {AS_OF} - 88 AND max_date >= {AS_OF} - 89, false) AS overlaps,
       CAST({AS_OF} - min_date AS INTEGER) AS cover_start, CAST({AS_OF} - max_date AS INTEGER) AS cover_end
FROM b
"""

DATE_PARSE_RATE = f"""
WITH c AS (SELECT count(*) AS total, count({_date('transaction_date')}) AS parseable
           FROM invoice_lines WHERE starts_with(tracking_number, '1Z'))
SELECT total, parseable, total - parseable AS unparseable,
       CASE WHEN total = 0 THEN NULL ELSE parseable * 100.0 / total END AS parseable_pct,
       CASE WHEN total = 0 THEN NULL ELSE (total - parseable) * 100.0 / total END AS unparseable_pct
FROM c
"""

WINDOW_FUNNEL = f"""
WITH t AS (SELECT tracking_number, starts_with(tracking_number, '1Z') AS carrier,
                  starts_with(tracking_number, '1Z') AND {_window('transaction_date', 89, 88)} AS in_window
           FROM invoice_lines)
SELECT count(*) AS rows, count(DISTINCT tracking_number) AS tracking_numbers,
       count(DISTINCT tracking_number) FILTER (WHERE carrier) AS carrier_numbers,
       count(*) FILTER (WHERE in_window) AS window_rows,
       count(DISTINCT tracking_number) FILTER (WHERE in_window) AS window_numbers
FROM t
"""

ISO_CONFORMANCE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS non_null,
       count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) AS iso_like,
       CASE WHEN count({c}) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) * 100.0 / count({c}) END AS iso_pct
FROM invoice_lines""" for c in ("invoice_date", "transaction_date"))

IDENTIFIER_CARDINALITY = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT nullif({c}, '')) AS distinct_values FROM invoice_lines"
    for c in ("invoice_number", "tracking_number", "account_number", "sender_company_name", "receiver_company_name"))

DATE_AGES = f"""
SELECT _row_id, transaction_date, d AS parsed_date, CAST({AS_OF} - d AS INTEGER) AS age_days
FROM (SELECT _row_id, transaction_date, {_date('transaction_date')} AS d FROM invoice_lines)
"""

EXCLUSION_REASONS = f"""
SELECT tracking_number, account_number, transaction_date, d AS parsed_date,
       CASE WHEN transaction_date IS NULL THEN 'null'
            WHEN length({_strip('transaction_date')}) = 0 THEN 'empty'
            WHEN d IS NULL THEN 'unparseable' ELSE 'out_of_range' END AS reason
FROM (SELECT *, {_date('transaction_date')} AS d FROM invoice_lines WHERE starts_with(tracking_number, '1Z'))
WHERE NOT coalesce(d BETWEEN {AS_OF} - 89 AND {AS_OF} - 70, false)
"""

RAW_RANGE_FILTER = "SELECT * FROM invoice_lines WHERE transaction_date BETWEEN '2025-07-01' AND '2025-09-30'"

RECENT_LINES = f"""
SELECT * FROM (SELECT *, {_date('transaction_date')} AS parsed_date FROM invoice_lines)
WHERE parsed_date >= {AS_OF} - 7
"""

LATEST_ROWS = "SELECT * FROM invoice_lines ORDER BY import_time DESC NULLS LAST, _row_id DESC NULLS LAST LIMIT 5"

PAGE_ROWS = """
SELECT * FROM invoice_lines ORDER BY import_time, _row_id, version, recipient_number, account_number,
  account_country_territory, invoice_number, invoice_date, transaction_date, shipment_date, tracking_number,
  invoice_amount, net_amount, invoice_currency_code, charge_description, sender_company_name,
  receiver_company_name, sender_state, receiver_state, _extracted_at, _source_table, _load_id
  NULLS LAST LIMIT 100000
"""

SHIPMENT_LOOKUP = """
SELECT * FROM invoice_lines
WHERE tracking_number = (SELECT min(tracking_number) FROM invoice_lines WHERE starts_with(tracking_number, '1Z'))
"""

LOAD_RECONCILIATION = """
WITH s AS (SELECT count(*) AS source_rows, max(import_time) AS source_max_import FROM invoice_lines),
     t AS (SELECT count(*) AS target_rows, max(import_time) AS target_max_import FROM invoice_lines
           WHERE import_time < TIMESTAMPTZ '2025-12-01 00:00:00+00')
SELECT source_rows, target_rows,
       CASE WHEN source_rows = 0 THEN 0.0 ELSE target_rows * 100.0 / source_rows END AS coverage_pct,
       source_rows - target_rows AS missing_rows, source_max_import, target_max_import,
       coalesce(source_max_import = target_max_import, false) AS in_sync
FROM s, t
"""

PRIMARY_LOGIN_DIRECTORY = f"""
SELECT account_key, arg_max(seq, seq) AS seq, arg_max(account_type, seq) AS account_type,
       arg_max(carrier_login, seq) AS carrier_login
FROM (SELECT {_strip('account_number')} AS account_key, * FROM account_logins
      WHERE contains(account_type, 'Primary') AND account_number IS NOT NULL
        AND carrier_login IS NOT NULL AND carrier_password IS NOT NULL)
GROUP BY account_key
"""

SKIP_DECISIONS = f"""
WITH c AS ({CANDIDATE_SHIPMENTS})
SELECT c.tracking_number, c.account_number, s.status AS state_status,
       CASE WHEN s.status IS NULL THEN false
            WHEN s.status IN ('voided', 'already_voided', 'no_dispute_button', 'error') THEN true ELSE false END AS skip,
       CASE WHEN s.status IS NULL THEN 'new'
            WHEN s.status IN ('voided', 'already_voided', 'no_dispute_button', 'error') THEN s.status
            ELSE 'unknown_status' END AS reason
FROM c LEFT JOIN void_state s ON s.tracking_number = c.tracking_number
"""

DISPUTE_SUMMARY = """
SELECT count(*) AS total, count(*) FILTER (WHERE login_success) AS logins_ok,
       count(*) FILTER (WHERE billing_center_success) AS billing_reached,
       count(*) FILTER (WHERE message IS NOT NULL AND message <> '') AS errors,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE billing_center_success) * 100.0 / count(*) END AS reached_pct
FROM shipment_actions WHERE action = 'dispute'
"""

BATCH_EXPLOSION = """
WITH b AS (SELECT batch_number, result.data.accepted AS acc, result.data.rejected AS rej FROM batch_lookups),
sizes AS (SELECT batch_number, acc, rej, CAST(coalesce(len(acc), 0) AS INTEGER) AS accepted_in_batch,
                 CAST(coalesce(len(rej), 0) AS INTEGER) AS rejected_in_batch FROM b)
SELECT batch_number, 'accepted' AS kind, a.number AS number,
       coalesce(a.track_info.latest_status.status, 'Unknown') AS status, CAST(NULL AS VARCHAR) AS message,
       accepted_in_batch, rejected_in_batch
FROM sizes, unnest(acc) AS t(a)
UNION ALL
SELECT batch_number, 'rejected', r.number, NULL, coalesce(r.error.message, 'Unknown error'),
       accepted_in_batch, rejected_in_batch
FROM sizes, unnest(rej) AS t(r)
"""

_PRICED = """
SELECT order_id, customer_id, order_date, quantity,
       CAST(round(q * p, 2) AS DECIMAL(18,2)) AS subtotal,
       CAST(round(q * p * pct * 0.01, 2) AS DECIMAL(18,2)) AS discount_amount,
       CAST(round(q * p - q * p * pct * 0.01 + s, 2) AS DECIMAL(18,2)) AS total_amount
FROM (SELECT *, CAST(quantity AS DECIMAL(10,0)) AS q, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(20,8)) AS p,
             CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(20,8)) AS s, CAST(discount_percent AS DECIMAL(5,0)) AS pct
      FROM shop_orders)
"""

ORDER_PRICING = f"""
SELECT *, CASE WHEN total_amount IS NULL THEN NULL ELSE total_amount > 200 END AS is_high_value,
       CASE WHEN total_amount > 300 THEN 'large' WHEN total_amount > 100 THEN 'medium'
            WHEN total_amount IS NOT NULL THEN 'small' END AS order_size
FROM ({_PRICED})
"""

DAILY_SALES = f"""
SELECT CAST(timezone('UTC', order_date) AS DATE) AS summary_date, count(*) AS total_orders,
       {_money('sum(total_amount)')} AS total_revenue,
       {_mean_money('total_amount')} AS avg_order_value,
       sum(quantity) AS total_items, {_money('sum(discount_amount)')} AS total_discounts,
       count(*) FILTER (WHERE is_high_value) AS high_value_orders,
       CAST(round(CAST(count(*) FILTER (WHERE is_high_value) AS DECIMAL(20,0)) * 100 / count(*), 1) AS DECIMAL(5,1)) AS high_value_rate
FROM ({ORDER_PRICING}) GROUP BY 1
"""

CUSTOMER_ANALYTICS = f"""
WITH c AS (
  SELECT customer_id, count(*) AS total_orders, {_money('sum(total_amount)')} AS total_spent,
         {_mean_money('total_amount')} AS avg_order_value, sum(quantity) AS total_items,
         CAST(timezone('UTC', min(order_date)) AS DATE) AS first_order_date,
         CAST(timezone('UTC', max(order_date)) AS DATE) AS last_order_date
  FROM ({_PRICED}) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, total_orders, total_spent, avg_order_value, total_items, first_order_date, last_order_date,
       CAST({AS_OF} - first_order_date AS INTEGER) AS days_since_first_order,
       CAST({AS_OF} - last_order_date AS INTEGER) AS days_since_last_order,
       total_spent AS customer_lifetime_value,
       CAST(round(CAST(total_orders AS DECIMAL(20,0)) * 30 / greatest({AS_OF} - first_order_date, 1), 2) AS DECIMAL(18,2)) AS order_frequency,
       CASE WHEN total_spent > 1000 THEN 'VIP' WHEN total_spent > 500 THEN 'Premium' ELSE 'Regular' END AS customer_tier,
       {AS_OF} - last_order_date <= 30 AS is_active
FROM c
"""

TIER_SUMMARY = f"""
SELECT customer_tier, count(*) AS customers, avg(CAST(total_spent AS DOUBLE)) AS avg_spent
FROM ({CUSTOMER_ANALYTICS}) GROUP BY 1
"""

REVENUE_TOTALS = f"""
SELECT count(*) AS orders, {_money('sum(total_amount)')} AS revenue,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(CAST(sign(sum(total_amount) * 100) * ((abs(CAST(sum(total_amount) * 100 AS HUGEINT)) * 2 + count(*)) // (2 * count(*)))
                      AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_order_value
FROM ({_PRICED})
"""

TOP_CUSTOMERS = f"""
SELECT customer_id, total_spent, total_orders, customer_tier FROM ({CUSTOMER_ANALYTICS})
ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 3
"""

SENSOR_STATUS_COUNTS = "SELECT status, count(*) AS readings FROM sensor_readings GROUP BY status"

EMAIL_DOMAIN_COUNTS = """
SELECT CASE WHEN email IS NULL OR NOT contains(email, '@') THEN NULL ELSE split_part(email, '@', 2) END AS domain,
       count(*) AS users
FROM user_profiles GROUP BY 1
"""

POST_TEXT_METRICS = """
WITH c AS (SELECT post_id, CAST(length(title) AS INTEGER) AS title_length,
                  CAST(coalesce(len(regexp_extract_all(body, '[^ \\t\\n\\r\\f\\v]+')), 0) AS INTEGER) AS word_count
           FROM forum_posts)
SELECT post_id, title_length, word_count, (SELECT avg(word_count) FROM c) AS mean_word_count FROM c
"""

LOGIN_EXTRACT = """
SELECT seq, account_number, account_type, carrier_login, carrier_password IS NOT NULL AS has_password
FROM account_logins
"""

RUN_ARCHIVE = """
SELECT *, TIMESTAMP '2025-10-01 06:00:00' AS run_ts, 'state' AS step FROM void_state
"""

INVOICE_WINDOW_PUBLISH = f"""
SELECT *, {_date('transaction_date')} AS txn_date FROM invoice_lines WHERE {_window('transaction_date', 89, 79)}
"""

INVOICE_PERIOD_BACKFILL = f"""
SELECT * REPLACE (TIMESTAMPTZ '2025-10-01 06:00:00+00' AS _extracted_at, 'backfill-20251001' AS _load_id)
FROM invoice_lines
WHERE transaction_date BETWEEN '2025-07-01' AND '2025-12-31'
   OR {_date('transaction_date')} BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
"""

INVOICE_MERGE = """
WITH s AS (SELECT * FROM invoice_lines WHERE import_time < TIMESTAMPTZ '2025-10-01 00:00:00+00'),
     i AS (SELECT * FROM invoice_lines WHERE import_time >= TIMESTAMPTZ '2025-10-01 00:00:00+00')
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.invoice_number IS NOT DISTINCT FROM s.invoice_number)
UNION ALL SELECT * FROM i
"""

MULTI_TABLE_EXTRACT = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, count(*) AS rows_written FROM {t}"
    for t in ("invoice_lines", "account_logins", "tracking_responses", "batch_lookups", "void_state",
              "shipment_actions", "shipment_listings", "login_sessions", "shop_orders", "sensor_readings",
              "user_profiles", "forum_posts"))

RECORDS_PER_SHIPMENT_DATE = """
SELECT transaction_date, shipment_date, count(*) AS lines, count(DISTINCT tracking_number) AS tracking_numbers
FROM invoice_lines GROUP BY transaction_date, shipment_date
"""

CHARGE_TYPE_FREQUENCIES = """
SELECT charge_description AS value, count(*) AS n FROM invoice_lines
GROUP BY charge_description ORDER BY n DESC, value NULLS LAST LIMIT 10
"""

TRANSACTION_DATE_FREQUENCIES = """
SELECT transaction_date AS value, count(*) AS n FROM invoice_lines
GROUP BY transaction_date ORDER BY n DESC, value NULLS LAST LIMIT 10
"""

INVOICE_DATE_STATS = f"""
SELECT min(invoice_date) AS min_text, max(invoice_date) AS max_text,
       count(DISTINCT invoice_date) AS distinct_values, count(*) AS rows
FROM invoice_lines WHERE {_present('invoice_date')}
"""


def _coordinate(x: str) -> str:
    s = _strip(x)
    return (f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN CAST({s} AS DOUBLE) END, 0.0)")


PROFILE_FLATTENING = f"""
SELECT user_id, name, username, email,
       address.street AS address_street, address.suite AS address_suite, address.city AS address_city,
       address.zipcode AS address_zipcode,
       {_coordinate('address.geo.lat')} AS geo_lat, {_coordinate('address.geo.lng')} AS geo_lng,
       phone, website, company.name AS company_name, company.catchPhrase AS company_catch_phrase,
       company.bs AS company_bs
FROM user_profiles
"""

# The label-only rule over the JSON bodies, with DuckDB's JSON functions.
_CLASSIFICATION_TEMPLATE = """
WITH r AS (
  SELECT lookup_id, response_body AS b,
         CASE WHEN json_valid(response_body) THEN json_type(response_body) = 'OBJECT' ELSE false END AS ok
  FROM @SOURCE@ WHERE response_body IS NOT NULL),
p AS (
  SELECT lookup_id, ok,
         CASE WHEN ok THEN json_type(b, '$.trackResponse') END AS track_type,
         CASE WHEN ok THEN json_extract(b, '$.trackResponse.shipment') END AS ships,
         CASE WHEN ok THEN json_extract(b, '$.trackResponse.shipment[0].package') END AS pkgs,
         CASE WHEN ok THEN json_extract(b, '$.trackResponse.shipment[0].package[0].activity') END AS acts
  FROM r),
q AS (
  SELECT *,
    CASE WHEN json_type(ships) = 'ARRAY' THEN json_array_length(ships) ELSE 0 END AS n_ships,
    CASE WHEN json_type(pkgs) = 'ARRAY' THEN json_array_length(pkgs) ELSE 0 END AS n_pkgs,
    CASE WHEN json_type(acts) = 'ARRAY' THEN json_array_length(acts) ELSE 0 END AS n_acts,
    coalesce(json_type(acts, '$[0].status') NOT IN ('OBJECT', 'NULL'), false) AS odd_status,
    coalesce(trim(json_extract_string(acts, '$[0].status.description'), @WS@), '') AS descr,
    coalesce(json_extract_string(acts, '$[0].status.code'), '') AS code,
    coalesce(json_extract_string(acts, '$[0].status.type'), '') AS typ
  FROM p)
SELECT lookup_id,
  NOT (NOT ok OR track_type IS NOT NULL AND track_type <> 'OBJECT') AND n_ships > 0 AND n_pkgs > 0 AND n_acts = 1
    AND descr = '@LABEL@' AND code = 'MP' AND typ = 'M' AS is_label_only,
  CASE WHEN NOT ok OR (track_type IS NOT NULL AND track_type <> 'OBJECT') THEN 'Error parsing response'
       WHEN n_ships = 0 THEN 'No shipment data found'
       WHEN n_pkgs = 0 THEN 'No package data found'
       WHEN n_acts = 0 THEN 'No activity data found'
       WHEN n_acts <> 1 THEN 'Has ' || n_acts || ' activity records (expected exactly 1)'
       WHEN odd_status THEN 'Error parsing response'
       WHEN descr <> '@LABEL@' THEN 'Different status description: ''' || descr || ''''
       WHEN code <> 'MP' OR typ <> 'M' THEN 'Description matches but code/type differs: ' || code || '/' || typ
       ELSE 'Matches label-only criteria exactly' END AS reason
FROM q
"""


def _classification(source: str) -> str:
    """The classifier over any relation with ``lookup_id`` and ``response_body``."""
    return (_CLASSIFICATION_TEMPLATE.replace("@SOURCE@", source).replace("@WS@", _WS)
            .replace("@LABEL@", LABEL_CREATED_DESCRIPTION))


LABEL_ONLY_CLASSIFICATION = _classification("tracking_responses")

CURRENT_STATUS = """
WITH r AS (
  SELECT lookup_id, tracking_number, response_status_code AS code, response_body AS b,
         CASE WHEN json_valid(response_body) THEN json_type(response_body) = 'OBJECT' ELSE false END AS ok
  FROM tracking_responses),
p AS (
  SELECT lookup_id, tracking_number, code, ok,
         CASE WHEN ok THEN json_type(b, '$.trackResponse') IS NOT NULL ELSE false END AS has_track,
         CASE WHEN ok THEN json_extract_string(b, '$.trackResponse.shipment[0].package[0].currentStatus.code') END AS cur_code,
         CASE WHEN ok THEN json_extract_string(b, '$.trackResponse.shipment[0].package[0].currentStatus.description') END AS cur_desc
  FROM r),
s AS (
  SELECT *, CASE WHEN code IS NULL OR code <> 200 THEN 'http_error'
                 WHEN ok AND has_track AND cur_code IS NOT NULL AND cur_desc IS NOT NULL THEN 'ok'
                 ELSE 'unparseable' END AS state
  FROM p)
SELECT lookup_id, tracking_number, state,
       CASE WHEN state = 'ok' THEN cur_code END AS current_code,
       CASE WHEN state = 'ok' THEN cur_desc END AS current_description
FROM s
"""

# First activity's status along shipment[0].package[0].activity[0]: a missing key
# reads as one empty object, a JSON null, empty list or broken body as 'Unknown'.
FIRST_ACTIVITY_STATUS = """
WITH r AS (
  SELECT lookup_id, response_body AS b,
         CASE WHEN json_valid(response_body) THEN json_type(response_body) = 'OBJECT' ELSE false END AS ok
  FROM tracking_responses),
t AS (
  SELECT lookup_id, b, ok,
    CASE WHEN ok THEN json_type(b, '$.trackResponse') END AS t0,
    CASE WHEN ok THEN json_type(b, '$.trackResponse.shipment') END AS t1,
    CASE WHEN ok THEN json_array_length(b, '$.trackResponse.shipment') END AS n1,
    CASE WHEN ok THEN json_type(b, '$.trackResponse.shipment[0]') END AS e1,
    CASE WHEN ok THEN json_type(b, '$.trackResponse.shipment[0].package') END AS t2,
    CASE WHEN ok THEN json_array_length(b, '$.trackResponse.shipment[0].package') END AS n2,
    CASE WHEN ok THEN json_type(b, '$.trackResponse.shipment[0].package[0]') END AS e2,
    CASE WHEN ok THEN json_type(b, '$.trackResponse.shipment[0].package[0].activity') END AS t3,
    CASE WHEN ok THEN json_array_length(b, '$.trackResponse.shipment[0].package[0].activity') END AS n3,
    CASE WHEN ok THEN json_type(b, '$.trackResponse.shipment[0].package[0].activity[0]') END AS e3
  FROM r),
s AS (
  SELECT lookup_id, b,
    CASE WHEN NOT ok THEN 'unknown'
         WHEN t0 IS NULL THEN 'blank'
         WHEN t0 <> 'OBJECT' THEN 'unknown'
         WHEN t1 IS NULL THEN 'blank'
         WHEN t1 <> 'ARRAY' OR n1 = 0 OR e1 <> 'OBJECT' THEN 'unknown'
         WHEN t2 IS NULL THEN 'blank'
         WHEN t2 <> 'ARRAY' OR n2 = 0 OR e2 <> 'OBJECT' THEN 'unknown'
         WHEN t3 IS NULL THEN 'blank'
         WHEN t3 <> 'ARRAY' OR n3 = 0 OR e3 <> 'OBJECT' THEN 'unknown'
         ELSE 'ok' END AS state
  FROM t)
SELECT lookup_id,
  CASE state WHEN 'unknown' THEN 'Unknown' WHEN 'blank' THEN ''
       ELSE coalesce(trim(json_extract_string(b, '$.trackResponse.shipment[0].package[0].activity[0].status.description'), @@WS@@), '') END AS status_description,
  CASE state WHEN 'unknown' THEN 'Unknown' WHEN 'blank' THEN ''
       ELSE coalesce(json_extract_string(b, '$.trackResponse.shipment[0].package[0].activity[0].status.code'), '') END AS status_code,
  CASE state WHEN 'unknown' THEN 'Unknown' WHEN 'blank' THEN ''
       ELSE coalesce(json_extract_string(b, '$.trackResponse.shipment[0].package[0].activity[0].status.type'), '') END AS status_type
FROM s
""".replace("@@WS@@", _WS)

# The look-up step: each window candidate with the last stored attempt for its
# stripped number, and the outcome of that attempt.
_LOOKUP = f"""
WITH cand AS ({CANDIDATE_SHIPMENTS}),
resp AS (SELECT *, {_strip('tracking_number')} AS k FROM tracking_responses WHERE tracking_number IS NOT NULL),
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY request_timestamp DESC, lookup_id DESC) AS rn FROM resp)
  WHERE rn = 1),
answered AS (SELECT * FROM latest WHERE response_status_code = 200 AND response_body IS NOT NULL),
cls AS ({_classification('answered')}),
joined AS (
  SELECT c.tracking_number, c.account_number, l.lookup_id, l.response_status_code, l.processing_time_seconds,
         l.response_body, cls.is_label_only, cls.reason AS cls_reason,
         CASE WHEN l.lookup_id IS NULL THEN 'not_looked_up'
              WHEN l.response_status_code IS NULL THEN coalesce(l.error_type, 'request_exception')
              WHEN l.response_status_code = 429 THEN 'rate_limit'
              WHEN l.response_status_code >= 400 THEN 'http_error'
              ELSE 'unexpected_error' END AS error_class,
         coalesce(l.response_status_code = 200 AND l.response_body IS NOT NULL, false) AS answered
  FROM cand c LEFT JOIN latest l ON {_strip('c.tracking_number')} = l.k
  LEFT JOIN cls ON cls.lookup_id = l.lookup_id)
SELECT tracking_number, account_number, lookup_id, response_status_code,
       CASE WHEN NOT answered THEN 'error' WHEN is_label_only THEN 'label_only' ELSE 'excluded' END AS outcome,
       CASE WHEN NOT answered THEN error_class ELSE cls_reason END AS reason,
       CASE WHEN NOT answered THEN error_class END AS error_type,
       processing_time_seconds
FROM joined
"""

LABEL_ONLY_LOOKUP = _LOOKUP

_LABEL_ONLY_PAIRS = f"SELECT tracking_number, account_number FROM ({_LOOKUP}) WHERE outcome = 'label_only'"

_MAPPED = f"""
SELECT lo.tracking_number, lo.account_number, right(lo.account_number, 6) AS account_key, d.carrier_login, d.seq
FROM ({_LABEL_ONLY_PAIRS}) lo
JOIN ({PRIMARY_LOGIN_DIRECTORY}) d ON d.account_key = right(lo.account_number, 6)
WHERE lo.account_number IS NOT NULL AND lo.account_number <> ''
"""

AUDIT_WORKLIST = f"""
SELECT m.tracking_number, m.account_number, m.account_key, m.carrier_login, m.seq
FROM ({_MAPPED}) m LEFT JOIN void_state s ON s.tracking_number = m.tracking_number
WHERE s.status IS NULL OR s.status NOT IN ('voided', 'already_voided', 'no_dispute_button', 'error')
"""

UNMAPPED_SHIPMENTS = f"""
SELECT lo.tracking_number, lo.account_number,
       CASE WHEN lo.account_number IS NULL OR lo.account_number = '' THEN 'no account' ELSE 'no login' END AS reason
FROM ({_LABEL_ONLY_PAIRS}) lo
WHERE lo.account_number IS NULL OR lo.account_number = ''
   OR NOT EXISTS (SELECT 1 FROM ({PRIMARY_LOGIN_DIRECTORY}) d WHERE d.account_key = right(lo.account_number, 6))
"""

LOGIN_BATCHES = f"""
SELECT carrier_login, min(account_key) AS account_key, count(DISTINCT account_key) AS accounts,
       count(*) AS shipments, list_sort(list(tracking_number)) AS tracking_numbers
FROM ({AUDIT_WORKLIST}) GROUP BY carrier_login
"""

ACCOUNT_BATCHES = f"""
WITH m AS ({_MAPPED})
SELECT account_key, count(*) AS shipments, list_slice(list_sort(list(tracking_number)), 1, 3) AS first_numbers,
       (SELECT count(*) FROM ({_LABEL_ONLY_PAIRS})) AS input_shipments,
       (SELECT count(*) FROM m) AS mapped_shipments,
       (SELECT count(DISTINCT account_key) FROM m) AS accounts
FROM m GROUP BY account_key
"""

LOOKUP_SUMMARY = f"""
SELECT count(*) AS processed,
       count(*) FILTER (WHERE outcome = 'label_only') AS label_only,
       count(*) FILTER (WHERE outcome = 'excluded') AS excluded,
       count(*) FILTER (WHERE outcome = 'error') AS errors,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE outcome = 'label_only') * 100.0 / count(*) END
         AS label_only_pct,
       avg(processing_time_seconds) AS latency_mean, min(processing_time_seconds) AS latency_min,
       max(processing_time_seconds) AS latency_max, count(processing_time_seconds) AS latency_count
FROM ({_LOOKUP})
"""

VOID_SUMMARY = f"""
WITH w AS ({_LABEL_ONLY_PAIRS}),
last AS (SELECT tracking_number, arg_max(success, (run_ts, action_id)) AS success
         FROM shipment_actions WHERE action = 'void' GROUP BY tracking_number),
j AS (SELECT w.tracking_number, l.tracking_number IS NOT NULL AS attempted, l.success
      FROM w LEFT JOIN last l ON l.tracking_number = w.tracking_number)
SELECT count(*) AS worklist_rows, count(*) FILTER (WHERE success) AS voided,
       count(*) FILTER (WHERE attempted AND NOT coalesce(success, false)) AS failed,
       count(*) FILTER (WHERE NOT attempted) AS not_attempted,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE success) * 100.0 / count(*) END AS void_rate
FROM j
"""

LISTING_SPLIT = f"""
WITH w AS ({AUDIT_WORKLIST}),
l AS (SELECT account_key, {_strip('tracking_number')} AS k, tracking_number FROM shipment_listings),
acc AS (SELECT account_key, count(*) AS n, count(tracking_number) AS numbered FROM l GROUP BY account_key),
r AS (
  SELECT w.tracking_number, w.account_number, w.account_key,
         CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.account_key = w.account_key
                             AND l.k = {_strip('w.tracking_number')}) THEN 'listed'
              WHEN acc.n IS NULL THEN 'not_searched'
              WHEN acc.numbered = 0 THEN 'empty_listing'
              ELSE 'not_listed' END AS reason
  FROM w LEFT JOIN acc ON acc.account_key = w.account_key)
SELECT tracking_number, account_number, account_key, reason = 'listed' AS listed, reason FROM r
"""

def _outcome_state(fan_out: bool) -> str:
    """Processing state after the dispute outcomes (optionally with session failures fanned out)."""
    fails = """
fails AS (SELECT account_key, CAST(timezone('UTC', run_ts) AS DATE) AS d,
                 arg_max(message, (run_ts, session_id)) AS msg
          FROM login_sessions WHERE success = false GROUP BY 1, 2),""" if fan_out else ""
    join = """LEFT JOIN fails f ON f.account_key = a.account_key AND f.d = CAST(timezone('UTC', a.run_ts) AS DATE)""" \
        if fan_out else ""
    failed = "f.account_key IS NOT NULL" if fan_out else "false"
    msg = "f.msg" if fan_out else "NULL"
    return f"""
WITH {fails}
o AS (SELECT a.*, {failed} AS failed, {msg} AS fail_msg
      FROM shipment_actions a {join} WHERE a.action = 'dispute'),
w AS (SELECT tracking_number, CASE WHEN failed THEN 'error' ELSE dispute_status END AS status,
             strftime(timezone('UTC', run_ts), '%Y-%m-%dT%H:%M:%S.%f') AS updated_at, account_number,
             CASE WHEN failed THEN fail_msg WHEN dispute_status = 'error' THEN message END AS error_message,
             run_ts, action_id
      FROM o),
latest AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY tracking_number ORDER BY run_ts DESC, action_id DESC) AS rn
             FROM w WHERE status IN ('voided', 'no_dispute_button', 'error'))
           WHERE rn = 1)
SELECT v.tracking_number, v.status, v.updated_at, v.account_number, v.error_message FROM void_state v
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.tracking_number = v.tracking_number)
UNION ALL
SELECT tracking_number, status, updated_at, account_number, error_message FROM latest
"""


DISPUTE_OUTCOME_RECORDING = _outcome_state(fan_out=True)
OUTCOME_STREAM_STATE = _outcome_state(fan_out=False)

# Label dates: the earliest label-created activity of the first package in the
# latest readable 200 response per stripped tracking number.
LABEL_AGES = f"""
WITH ok AS (
  SELECT *, {_strip('tracking_number')} AS k FROM tracking_responses
  WHERE response_status_code = 200 AND response_body IS NOT NULL
    AND CASE WHEN json_valid(response_body) THEN json_type(response_body) = 'OBJECT' ELSE false END),
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY request_timestamp DESC, lookup_id DESC) AS rn FROM ok)
  WHERE rn = 1),
acts AS (
  SELECT k, lookup_id,
         json_extract_string(response_body, '$.trackResponse.shipment[0].package[0].currentStatus.description')
           AS current_status,
         json_transform(json_extract(response_body, '$.trackResponse.shipment[0].package[0].activity'),
                        '[{{"status": {{"code": "VARCHAR", "type": "VARCHAR"}}, "date": "VARCHAR"}}]') AS a
  FROM latest),
dated AS (
  SELECT k AS tracking_number, lookup_id AS source_lookup_id, current_status,
         list_min(list_transform(list_filter(a, lambda x: x.status.code = 'MP' AND x.status.type = 'M'),
                                 lambda x: CAST(try_strptime(x.date, '%Y%m%d') AS DATE))) AS label_created_date
  FROM acts)
SELECT tracking_number, label_created_date, CAST({AS_OF} - label_created_date AS INTEGER) AS days_since_label_created,
       current_status, source_lookup_id
FROM dated WHERE label_created_date IS NOT NULL
"""

VOID_SCENARIOS = f"""
WITH a AS ({LABEL_AGES}), s(scenario, min_days, max_days) AS (VALUES ('15-20', 15, 20), ('10-25', 10, 25), ('20-30', 20, 30))
SELECT s.scenario, s.min_days, s.max_days,
       (SELECT count(*) FROM a WHERE days_since_label_created BETWEEN s.min_days AND s.max_days) AS shipments
FROM s
"""

VOID_BREAKDOWN = f"""
WITH c AS (SELECT * FROM ({LABEL_AGES}) WHERE days_since_label_created BETWEEN 15 AND 20)
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, count(*) AS shipments FROM c
UNION ALL SELECT 'status', current_status, count(*) FROM c GROUP BY current_status
UNION ALL SELECT 'age', CAST(days_since_label_created AS VARCHAR), count(*) FROM c GROUP BY days_since_label_created
UNION ALL SELECT 'source', CAST(source_lookup_id AS VARCHAR), count(*) FROM c GROUP BY source_lookup_id
"""

INVOICE_STREAM_INGEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY _row_id ORDER BY import_time) AS rn FROM invoice_lines)
WHERE rn = 1
"""

ORDER_TABLE_DERIVATION = """
SELECT 'priced_orders' AS table_name, count(*) AS rows FROM shop_orders
UNION ALL SELECT 'daily_sales_summary', count(DISTINCT CAST(timezone('UTC', order_date) AS DATE)) FROM shop_orders
UNION ALL SELECT 'customer_analytics', count(DISTINCT customer_id) FROM shop_orders
"""

LOGIN_BATCH_ASSIGNMENTS = f"""
WITH w AS ({AUDIT_WORKLIST})
SELECT w.carrier_login, min(w.account_key) OVER (PARTITION BY w.carrier_login) AS batch_account_key,
       count(*) OVER (PARTITION BY w.carrier_login) AS batch_shipments,
       w.tracking_number, w.account_number, w.account_key
FROM w
"""

# The label-only CSV of the look-up run: label-only pairs with the first activity's
# status (commas in the description written as ';'); a NULL account reads back as ''.
LABEL_ONLY_CSV = f"""
WITH lk AS ({_LOOKUP}), fa AS ({FIRST_ACTIVITY_STATUS})
SELECT lk.tracking_number, coalesce(lk.account_number, '') AS account_number,
       replace(fa.status_description, ',', ';') AS status_description, fa.status_code, fa.status_type,
       '20251001_060000' AS date_processed
FROM lk LEFT JOIN fa ON fa.lookup_id = lk.lookup_id
WHERE lk.outcome = 'label_only'
"""

# The worklist built from that file: the audit worklist with the file's status columns.
DISPUTE_WORKLIST = f"""
WITH lk AS ({_LOOKUP}), fa AS ({FIRST_ACTIVITY_STATUS}), w AS ({AUDIT_WORKLIST})
SELECT w.tracking_number, w.account_number, w.account_key, w.carrier_login,
       replace(fa.status_description, ',', ';') AS status_description, fa.status_code, fa.status_type
FROM w JOIN lk ON lk.tracking_number = w.tracking_number AND lk.account_number = w.account_number
LEFT JOIN fa ON fa.lookup_id = lk.lookup_id
"""

SCHEDULED_AUDIT_RUN = DISPUTE_WORKLIST

def _standardized(x: str) -> str:
    """A date text rewritten as yyyy-MM-dd when it reads as one of the ingest forms; else unchanged."""
    s = _strip(x)
    ts = (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}[T ][0-9]{{1,2}}:[0-9]{{2}}"
          f"(:[0-9]{{2}}([.][0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?') "
          f"THEN {_date(f'regexp_extract({s}, ' + chr(39) + '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})' + chr(39) + ', 1)')} END")
    slash = (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') AND NOT starts_with({s}, '0000') "
             f"THEN CAST(try_strptime({s}, '%Y/%m/%d') AS DATE) END")
    compact = (f"CASE WHEN regexp_full_match({s}, '[0-9]{{8}}') AND NOT starts_with({s}, '0000') "
               f"THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END")
    month = (f"CASE WHEN regexp_full_match({s}, '[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}') "
             f"THEN CAST(try_strptime({s}, '%b %d, %Y') AS DATE) END")
    parsed = f"coalesce({_date(x)}, {ts}, {slash}, {compact}, {month})"
    return f"coalesce(strftime({parsed}, '%Y-%m-%d'), {x})"


INVOICE_EXTRACT = f"""
SELECT * REPLACE ({_standardized('invoice_date')} AS invoice_date, {_standardized('transaction_date')} AS transaction_date)
FROM invoice_lines WHERE import_time >= TIMESTAMPTZ '2025-07-04 00:00:00+00'
"""

# One row per reading: the copy received first (copies received together are alike).
SENSOR_STREAM_INGEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS rn FROM sensor_readings)
WHERE rn = 1
"""

# The run's dispute outcomes as the eight-column CSV, read back as text (empty text
# reads back as NULL).
DISPUTE_OUTCOME_CSV = """
WITH fails AS (SELECT account_key, CAST(timezone('UTC', run_ts) AS DATE) AS d,
                      arg_max(message, (run_ts, session_id)) AS msg
               FROM login_sessions WHERE success = false GROUP BY 1, 2)
SELECT nullif(a.tracking_number, '') AS tracking_number, nullif(a.account_number, '') AS account_number,
       nullif(a.username, '') AS username, CAST(a.login_success AS VARCHAR) AS login_success,
       CAST(a.billing_center_success AS VARCHAR) AS billing_center_success,
       nullif(a.billing_center_url, '') AS billing_center_url,
       CAST(a.search_success AS VARCHAR) AS search_success,
       nullif(CASE WHEN f.account_key IS NOT NULL THEN f.msg ELSE a.message END, '') AS error
FROM shipment_actions a
LEFT JOIN fails f ON f.account_key = a.account_key AND f.d = CAST(timezone('UTC', a.run_ts) AS DATE)
WHERE a.action = 'dispute'
"""

# Every look-up outcome with the body of the answer it was classified from.
LOOKUP_RESULTS_EXPORT = f"""
WITH lk AS ({_LOOKUP})
SELECT lk.tracking_number, lk.account_number, lk.lookup_id, lk.response_status_code, lk.reason, lk.error_type,
       lk.processing_time_seconds, CASE WHEN lk.outcome <> 'error' THEN r.response_body END AS response_body,
       lk.outcome
FROM lk LEFT JOIN tracking_responses r ON r.lookup_id = lk.lookup_id
"""

# Named query -> its reference SQL.
# The store without copies: each charge (all columns but the lineage) as its newest load stored it.
INVOICE_STORE_COMPACTION = f"""
SELECT DISTINCT * EXCLUDE (newest_load) FROM (
  SELECT *, first_value(_load_id) OVER (
    PARTITION BY {", ".join(c for c in INVOICE_COLUMNS if not c.startswith("_"))}
    ORDER BY _extracted_at DESC, _load_id DESC) AS newest_load
  FROM invoice_lines)
WHERE _load_id = newest_load
"""

_BILLED = f"""
       {_money("coalesce(sum(amount) FILTER (amount > 0), 0)")} AS charged,
       {_money("coalesce(-sum(amount) FILTER (amount < 0), 0)")} AS credited,
       {_money("coalesce(sum(amount), 0)")} AS balance"""

CREDIT_RECONCILIATION = f"""
WITH l AS (SELECT {_strip('tracking_number')} AS k, {_amount('net_amount')} AS amount
           FROM ({INVOICE_STORE_COMPACTION}))
SELECT s.tracking_number, s.status, count(l.k) AS lines, count(l.k) - count(amount) AS unreadable, {_BILLED},
       s.status = 'voided' AND coalesce(sum(amount), 0) > 0 AS credit_due
FROM void_state s LEFT JOIN l ON l.k = {_strip('s.tracking_number')} AND l.k <> ''
GROUP BY s.tracking_number, s.status
"""

UNSHIPPED_LABEL_CHARGES = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, {_strip('tracking_number')} AS k, row_number() OVER (
    PARTITION BY {_strip('tracking_number')} ORDER BY request_timestamp DESC, lookup_id DESC) AS rn
    FROM tracking_responses) WHERE rn = 1 AND response_status_code = 200 AND response_body IS NOT NULL),
unshipped AS (SELECT k FROM latest JOIN ({_classification('latest')}) c USING (lookup_id) WHERE c.is_label_only),
l AS (SELECT {_strip('tracking_number')} AS k, right(nullif({_strip('account_number')}, ''), 6) AS account_key,
             {_amount('net_amount')} AS amount FROM ({INVOICE_STORE_COMPACTION}))
SELECT account_key, count(DISTINCT k) AS shipments, count(*) AS lines, {_BILLED}
FROM l WHERE starts_with(k, '1Z') AND k IN (SELECT k FROM unshipped)
GROUP BY account_key
"""

SLICED_INVOICE_LOAD = f"""
WITH w AS (SELECT import_time FROM invoice_lines
           WHERE transaction_date BETWEEN '2025-07-04' AND '2025-07-14'
              OR {_date('transaction_date')} BETWEEN DATE '2025-07-04' AND DATE '2025-07-14'),
b AS (SELECT min(import_time) AS first, max(import_time) AS last FROM w),
s AS (SELECT first + to_hours(unnest(range(0, datesub('hour', first, last) + 1))) AS slice_start
      FROM b WHERE first IS NOT NULL)
SELECT slice_start, slice_start + INTERVAL 1 HOUR AS slice_end, count(import_time) AS rows_loaded
FROM s LEFT JOIN w ON import_time >= slice_start AND import_time < slice_start + INTERVAL 1 HOUR
GROUP BY slice_start
"""

AUDIT_TRAIL = f"""
SELECT k.tracking_number, k.account_number,
       CASE WHEN k.outcome = 'error' THEN 'lookup_error' WHEN k.outcome = 'excluded' THEN 'excluded'
            WHEN u.reason IS NOT NULL THEN u.reason
            WHEN s.status IN ('voided', 'already_voided', 'no_dispute_button', 'error') THEN 'handled'
            ELSE 'worklist' END AS outcome,
       CASE WHEN k.outcome = 'error' THEN k.error_type WHEN k.outcome = 'excluded' THEN k.reason
            WHEN u.reason IS NULL AND s.status IN ('voided', 'already_voided', 'no_dispute_button', 'error')
            THEN s.status END AS detail
FROM ({_LOOKUP}) k
LEFT JOIN ({UNMAPPED_SHIPMENTS}) u
  ON u.tracking_number = k.tracking_number AND u.account_number IS NOT DISTINCT FROM k.account_number
LEFT JOIN void_state s ON s.tracking_number = k.tracking_number
"""

LOOKUP_COMPLETION = f"""
WITH stored AS ({_LOOKUP}), asked AS ({_LOOKUP.replace('tracking_responses', 'carrier_answers')})
SELECT s.tracking_number, s.account_number,
       CASE WHEN s.outcome = 'error' THEN a.outcome ELSE s.outcome END AS outcome,
       CASE WHEN s.outcome = 'error' THEN a.reason ELSE s.reason END AS reason,
       CASE WHEN s.outcome = 'error' THEN a.error_type END AS error_type,
       CASE WHEN s.outcome = 'error' THEN 'asked' ELSE 'stored' END AS source
FROM stored s JOIN asked a
  ON a.tracking_number = s.tracking_number AND a.account_number IS NOT DISTINCT FROM s.account_number
"""

VOID_RUN_OUTCOMES = f"""
WITH session AS (SELECT account_key, max_by({{'ok': success, 'stage': failed_stage, 'message': message}},
                                            {{'a': run_ts, 'b': session_id}}) AS last
                 FROM login_sessions GROUP BY account_key),
listing AS (SELECT account_key, list({_strip('tracking_number')}) FILTER (tracking_number IS NOT NULL) AS numbers
            FROM shipment_listings GROUP BY account_key),
tried AS (SELECT tracking_number, max_by({{'ok': success, 'message': message}}, {{'a': run_ts, 'b': action_id}}) AS last
          FROM shipment_actions WHERE action = 'void' GROUP BY tracking_number),
m AS (SELECT m.tracking_number, m.account_number, m.account_key, s.last AS session, t.last AS tried,
             CASE WHEN NOT s.last.ok THEN 'session' WHEN l.numbers IS NULL THEN 'nothing'
                  WHEN NOT list_contains(l.numbers, {_strip('m.tracking_number')}) THEN 'missing' ELSE 'tried' END AS rule
      FROM ({_MAPPED}) m LEFT JOIN session s USING (account_key) LEFT JOIN listing l USING (account_key)
      LEFT JOIN tried t USING (tracking_number))
SELECT tracking_number, account_number, account_key,
       rule = 'tried' AND coalesce(tried.ok, false) AS success,
       CASE rule WHEN 'session' THEN
              CASE session.stage WHEN 'login' THEN 'Login failed: ' WHEN 'navigation' THEN 'Navigation failed: '
                                 ELSE '' END || session.message
            WHEN 'nothing' THEN 'Not visible on filtered page'
            WHEN 'missing' THEN 'Not visible on filtered page (outside date range or already voided)'
            ELSE tried.message END AS message
FROM m
"""

REFERENCE_SQL = {
    "candidate_shipments": CANDIDATE_SHIPMENTS,
    "distinct_tracking": DISTINCT_TRACKING,
    "dataset_overview": DATASET_OVERVIEW,
    "top_senders": TOP_SENDERS,
    "top_lanes": TOP_LANES,
    "value_frequencies": VALUE_FREQUENCIES,
    "charge_type_stats": CHARGE_TYPE_STATS,
    "net_amount_summary": NET_AMOUNT_SUMMARY,
    "invoice_amount_stats": INVOICE_AMOUNT_STATS,
    "amount_histogram": AMOUNT_HISTOGRAM,
    "top_accounts": TOP_ACCOUNTS,
    "records_per_date": RECORDS_PER_DATE,
    "distinct_dates": DISTINCT_DATES,
    "currency_share": CURRENCY_SHARE,
    "column_completeness": COLUMN_COMPLETENESS,
    "completeness_summary": COMPLETENESS_SUMMARY,
    "missing_counts": MISSING_COUNTS,
    "duplicate_keys": DUPLICATE_KEYS,
    "invalid_amounts": INVALID_AMOUNTS,
    "future_dates": FUTURE_DATES,
    "load_audit": LOAD_AUDIT,
    "load_summary": LOAD_SUMMARY,
    "raw_date_stats": RAW_DATE_STATS,
    "date_coverage": DATE_COVERAGE,
    "date_parse_rate": DATE_PARSE_RATE,
    "window_funnel": WINDOW_FUNNEL,
    "iso_conformance": ISO_CONFORMANCE,
    "identifier_cardinality": IDENTIFIER_CARDINALITY,
    "date_ages": DATE_AGES,
    "exclusion_reasons": EXCLUSION_REASONS,
    "raw_range_filter": RAW_RANGE_FILTER,
    "recent_lines": RECENT_LINES,
    "latest_rows": LATEST_ROWS,
    "page_rows": PAGE_ROWS,
    "shipment_lookup": SHIPMENT_LOOKUP,
    "load_reconciliation": LOAD_RECONCILIATION,
    "batch_explosion": BATCH_EXPLOSION,
    "order_pricing": ORDER_PRICING,
    "daily_sales": DAILY_SALES,
    "customer_analytics": CUSTOMER_ANALYTICS,
    "tier_summary": TIER_SUMMARY,
    "revenue_totals": REVENUE_TOTALS,
    "top_customers": TOP_CUSTOMERS,
    "sensor_status_counts": SENSOR_STATUS_COUNTS,
    "email_domain_counts": EMAIL_DOMAIN_COUNTS,
    "post_text_metrics": POST_TEXT_METRICS,
    "login_extract": LOGIN_EXTRACT,
    "run_archive": RUN_ARCHIVE,
    "invoice_window_publish": INVOICE_WINDOW_PUBLISH,
    "invoice_period_backfill": INVOICE_PERIOD_BACKFILL,
    "invoice_merge": INVOICE_MERGE,
    "multi_table_extract": MULTI_TABLE_EXTRACT,
    "records_per_shipment_date": RECORDS_PER_SHIPMENT_DATE,
    "charge_type_frequencies": CHARGE_TYPE_FREQUENCIES,
    "transaction_date_frequencies": TRANSACTION_DATE_FREQUENCIES,
    "invoice_date_stats": INVOICE_DATE_STATS,
    "profile_flattening": PROFILE_FLATTENING,
    "label_only_classification": LABEL_ONLY_CLASSIFICATION,
    "current_status": CURRENT_STATUS,
    "first_activity_status": FIRST_ACTIVITY_STATUS,
    "dispute_outcome_recording": DISPUTE_OUTCOME_RECORDING,
    "outcome_stream_state": OUTCOME_STREAM_STATE,
    "invoice_stream_ingest": INVOICE_STREAM_INGEST,
    "order_table_derivation": ORDER_TABLE_DERIVATION,
    "label_only_csv": LABEL_ONLY_CSV,
    "dispute_worklist": DISPUTE_WORKLIST,
    "scheduled_audit_run": SCHEDULED_AUDIT_RUN,
    "invoice_extract": INVOICE_EXTRACT,
    "sensor_stream_ingest": SENSOR_STREAM_INGEST,
    "dispute_outcome_csv": DISPUTE_OUTCOME_CSV,
    "lookup_results_export": LOOKUP_RESULTS_EXPORT,
    "invoice_store_compaction": INVOICE_STORE_COMPACTION,
    "credit_reconciliation": CREDIT_RECONCILIATION,
    "unshipped_label_charges": UNSHIPPED_LABEL_CHARGES,
    "sliced_invoice_load": SLICED_INVOICE_LOAD,
    "audit_trail": AUDIT_TRAIL,
    "lookup_completion": LOOKUP_COMPLETION,
}
