"""DuckDB statements of the journal and ledger, used to test the Spark jobs.

They state the same results in plain SQL over the raw tables (registered as
views under their table names): the invoice match is the literal three-way
OR join and positions come from a plain ``row_number()``, so the rewrites of
the Spark jobs are checked independently. ``BOOK_LEDGER_CTE`` opens a WITH
clause that every other statement continues.
"""

BOOK_LEDGER_CTE = r"""
WITH
t AS (SELECT DISTINCT book_id, guid, num, post_date, enter_date, description FROM txns),
s AS (SELECT DISTINCT book_id, guid, tx_guid, account_guid, lot_guid, memo, value_num, quantity_denom
      FROM splits),
a AS (SELECT DISTINCT book_id, guid, name, account_type, code FROM accounts),
i AS (SELECT DISTINCT book_id, guid, id, post_txn, post_lot, owner_guid FROM invoices),
c AS (SELECT DISTINCT book_id, guid, id, name FROM customers),
v AS (SELECT DISTINCT book_id, guid, id, name FROM book_vendors),
fy AS (SELECT DISTINCT book_id, year_code, start_date, end_date FROM fiscal_years),
ts AS (
  SELECT t.book_id, t.guid AS txn_guid, s.guid AS split_guid, s.account_guid, s.lot_guid, s.memo,
         s.value_num, s.quantity_denom, t.post_date, t.num, t.description, t.enter_date
  FROM t LEFT JOIN s ON s.book_id = t.book_id AND s.tx_guid = t.guid),
m AS (
  SELECT ts.book_id, ts.txn_guid, ts.split_guid, i.guid AS invoice_guid,
         coalesce(i.post_txn = ts.txn_guid, false) AS by_txn,
         coalesce(i.post_lot = ts.lot_guid, false) AS by_lot,
         coalesce(i.id = ts.num, false) AS by_num
  FROM ts JOIN i ON i.book_id = ts.book_id
   AND (i.post_txn = ts.txn_guid OR i.post_lot = ts.lot_guid OR i.id = ts.num)),
journal AS (
  SELECT ts.book_id, ts.txn_guid, ts.split_guid, i.guid AS invoice_guid, ts.post_date, ts.enter_date,
         ts.description, ts.memo, ts.value_num, ts.quantity_denom, a.name, a.account_type, a.code,
         i.id AS invoice_id, c.id AS customer_id, c.name AS customer_name, v.id AS vendor_id,
         v.name AS vendor_name, ts.lot_guid, a.guid IS NOT NULL AS account_found
  FROM ts
  LEFT JOIN a ON a.book_id = ts.book_id AND a.guid = ts.account_guid
  LEFT JOIN i ON i.book_id = ts.book_id
   AND (i.post_txn = ts.txn_guid OR i.post_lot = ts.lot_guid OR i.id = ts.num)
  LEFT JOIN c ON c.book_id = i.book_id AND c.guid = i.owner_guid
  LEFT JOIN v ON v.book_id = i.book_id AND v.guid = i.owner_guid),
cj AS (
  SELECT *,
    CASE WHEN regexp_full_match(code, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(code, '^[+-]?[0-9]+') AS BIGINT) END AS code_num,
    CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN TRY_CAST(substr(post_date, 1, 10) AS DATE)
         WHEN regexp_full_match(post_date, '[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
         THEN CAST(TRY_STRPTIME(substr(post_date, 1, 8), '%Y%m%d') AS DATE) END AS post_day,
    CASE WHEN quantity_denom <> 0
         THEN CAST(((value_num::HUGEINT * 100000000) // quantity_denom)::DECIMAL(38,0) * 0.00000001
                   AS DECIMAL(28,8)) END AS value
  FROM journal),
rj AS (
  SELECT *, CASE
    WHEN split_guid IS NULL THEN 'no_split'
    WHEN NOT account_found THEN 'no_account'
    WHEN code IS NULL OR code = '' THEN 'no_code'
    WHEN code_num IS NULL THEN 'bad_code'
    WHEN post_date IS NULL THEN 'no_date'
    WHEN post_day IS NULL THEN 'bad_date'
    WHEN quantity_denom = 0 THEN 'zero_divisor' END AS reason
  FROM cj),
ledger AS (
  SELECT rj.book_id, split_guid, invoice_guid, txn_guid AS tx_guid, post_day AS post_date, enter_date,
         replace(description, chr(10), '') AS description, replace(memo, chr(10), '') AS memo,
         replace(name, chr(10), '') AS name, replace(account_type, chr(10), '') AS account_type,
         code_num AS code, replace(invoice_id, chr(10), '') AS invoice_id,
         replace(customer_id, chr(10), '') AS customer_id, replace(customer_name, chr(10), '') AS customer_name,
         replace(vendor_id, chr(10), '') AS vendor_id, replace(vendor_name, chr(10), '') AS vendor_name,
         value, lot_guid
  FROM rj JOIN fy ON fy.book_id = rj.book_id AND fy.year_code = 0
  WHERE reason IS NULL AND post_day <= fy.end_date),
cy AS (
  SELECT ledger.* FROM ledger JOIN fy ON fy.book_id = ledger.book_id AND fy.year_code = 0
  WHERE ledger.post_date >= fy.start_date)
"""

JOURNAL_SQL = """
SELECT book_id, txn_guid, split_guid, invoice_guid, post_date, enter_date, description, memo, value_num,
       quantity_denom, name, account_type, code, invoice_id, customer_id, customer_name, vendor_id, vendor_name
FROM journal
"""

TRANSACTION_SPLITS_SQL = """
SELECT book_id, txn_guid, split_guid, account_guid, lot_guid, memo, value_num, quantity_denom, post_date, num,
       description
FROM ts
"""

SPLIT_ACCOUNTS_SQL = """
SELECT s.book_id, s.guid AS split_guid, s.account_guid, a.name, a.account_type, a.code
FROM s LEFT JOIN a ON a.book_id = s.book_id AND a.guid = s.account_guid
"""

INVOICE_MATCHES_SQL = """
SELECT book_id, txn_guid, split_guid, invoice_guid, by_txn, by_lot, by_num FROM m
"""

CLEAN_TEXT_SQL = """
SELECT book_id, txn_guid, split_guid, invoice_guid,
       replace(description, chr(10), '') AS description, replace(memo, chr(10), '') AS memo,
       replace(name, chr(10), '') AS name, replace(account_type, chr(10), '') AS account_type,
       replace(invoice_id, chr(10), '') AS invoice_id, replace(customer_id, chr(10), '') AS customer_id,
       replace(customer_name, chr(10), '') AS customer_name, replace(vendor_id, chr(10), '') AS vendor_id,
       replace(vendor_name, chr(10), '') AS vendor_name
FROM journal
"""

ACCOUNT_CODES_SQL = r"""
SELECT book_id, guid, code,
       CASE WHEN regexp_full_match(code, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(code, '^[+-]?[0-9]+') AS BIGINT) END AS code_num,
       CASE WHEN code IS NULL OR code = '' THEN 'no_code'
            WHEN NOT regexp_full_match(code, '[+-]?[0-9]+(\.[0-9]+)?')
              OR TRY_CAST(regexp_extract(code, '^[+-]?[0-9]+') AS BIGINT) IS NULL THEN 'bad_code' END AS reason
FROM a
"""

POSTING_DATES_SQL = """
, pd AS (
  SELECT book_id, guid, post_date,
    CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN TRY_CAST(substr(post_date, 1, 10) AS DATE)
         WHEN regexp_full_match(post_date, '[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
         THEN CAST(TRY_STRPTIME(substr(post_date, 1, 8), '%Y%m%d') AS DATE) END AS post_day
  FROM t)
SELECT book_id, guid, post_date, post_day,
       CASE WHEN post_date IS NULL THEN 'no_date' WHEN post_day IS NULL THEN 'bad_date' END AS reason
FROM pd
"""

SPLIT_AMOUNTS_SQL = """
SELECT book_id, guid, tx_guid,
       CASE WHEN quantity_denom <> 0
            THEN CAST(((value_num::HUGEINT * 100000000) // quantity_denom)::DECIMAL(38,0) * 0.00000001
                      AS DECIMAL(28,8)) END AS value,
       CASE WHEN quantity_denom = 0 THEN 'zero_divisor' END AS reason
FROM s
"""

REJECTED_ROWS_SQL = """
SELECT book_id, txn_guid, split_guid, invoice_guid, reason, post_date, description, code, value_num,
       quantity_denom
FROM rj WHERE reason IS NOT NULL
"""

LEDGER_SQL = """
SELECT book_id, split_guid, invoice_guid, tx_guid, post_date, enter_date, description, memo, name, account_type,
       code, invoice_id, customer_id, customer_name, vendor_id, vendor_name, value
FROM ledger
"""

CURRENT_YEAR_SQL = """
SELECT book_id, split_guid, invoice_guid, tx_guid, post_date, description, memo, code, invoice_id, customer_id,
       customer_name, vendor_id, vendor_name, value
FROM cy
"""

LEDGER_EXPORT_SQL = """
SELECT book_id, split_guid, invoice_guid, tx_guid, post_date, description, memo, code, invoice_id, customer_id,
       vendor_id, value
FROM ledger
"""

LEDGER_STREAM_SQL = """
SELECT book_id, split_guid, invoice_guid, tx_guid, post_date, code, value FROM ledger
"""
