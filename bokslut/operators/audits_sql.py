"""DuckDB statements of the audit tables, continuing ``BOOK_LEDGER_CTE``."""

CODE_NUM = r"""CASE WHEN regexp_full_match(code, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(code, '^[+-]?[0-9]+') AS BIGINT) END"""

ACCOUNT_CLASS_CONFLICTS_SQL = f"""
, ac AS (SELECT DISTINCT book_id, guid, account_type, {CODE_NUM} AS code_num FROM accounts)
, cls AS (SELECT book_id, guid, code_num, account_type,
                 CASE WHEN account_type IN ('INCOME', 'EXPENSE') THEN 'result' ELSE 'balance' END AS type_class,
                 CASE WHEN code_num < 3000 THEN 'balance' ELSE 'result' END AS code_class
          FROM ac WHERE code_num IS NOT NULL)
SELECT * FROM cls WHERE type_class <> code_class
"""

DUPLICATE_ACCOUNT_CODES_SQL = f"""
, ac AS (SELECT DISTINCT book_id, guid, name, {CODE_NUM} AS code_num FROM accounts)
SELECT book_id, code_num, count(*) AS n_accounts, min(name) AS min_name, max(name) AS max_name
FROM ac WHERE code_num IS NOT NULL GROUP BY book_id, code_num HAVING count(*) >= 2
"""

INVOICE_ID_COLLISIONS_SQL = """
, inv AS (SELECT DISTINCT book_id, guid, id, owner_guid FROM invoices)
SELECT book_id, id, count(*) AS n_invoices, count(DISTINCT owner_guid) AS n_owners
FROM inv WHERE id IS NOT NULL GROUP BY book_id, id HAVING count(*) >= 2
"""

ORPHAN_SPLITS_SQL = """
SELECT s.book_id, s.guid AS split_guid,
       CASE WHEN NOT EXISTS (SELECT 1 FROM t WHERE t.book_id = s.book_id AND t.guid = s.tx_guid) THEN 'no_transaction'
            ELSE 'no_account' END AS reason
FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.book_id = s.book_id AND t.guid = s.tx_guid)
   OR NOT EXISTS (SELECT 1 FROM a WHERE a.book_id = s.book_id AND a.guid = s.account_guid)
"""

MULTI_MATCH_SPLITS_SQL = """
SELECT book_id, split_guid, txn_guid, count(DISTINCT invoice_guid) AS n_invoices
FROM m WHERE split_guid IS NOT NULL GROUP BY book_id, split_guid, txn_guid HAVING count(DISTINCT invoice_guid) >= 2
"""

RAW_IMBALANCES_SQL = """
, sv AS (
  SELECT s.book_id, s.tx_guid, s.quantity_denom,
         CASE WHEN s.quantity_denom <> 0
              THEN ((s.value_num::HUGEINT * 100000000) // s.quantity_denom)::DECIMAL(38,0) * 0.00000001 END AS value
  FROM s WHERE EXISTS (SELECT 1 FROM t WHERE t.book_id = s.book_id AND t.guid = s.tx_guid))
, agg AS (
  SELECT book_id, tx_guid AS txn_guid, CAST(coalesce(SUM(value), 0) AS DECIMAL(38,8)) AS imbalance,
         count(*) FILTER (WHERE quantity_denom = 0) AS n_zero_divisor
  FROM sv GROUP BY book_id, tx_guid)
SELECT * FROM agg WHERE imbalance <> 0 OR n_zero_divisor > 0
"""

BACKDATED_ENTRIES_SQL = """
, pd AS (
  SELECT book_id, guid,
    CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN TRY_CAST(substr(post_date, 1, 10) AS DATE)
         WHEN regexp_full_match(post_date, '[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
         THEN CAST(TRY_STRPTIME(substr(post_date, 1, 8), '%Y%m%d') AS DATE) END AS post_day,
    CASE WHEN regexp_full_match(enter_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN TRY_CAST(substr(enter_date, 1, 10) AS DATE) END AS enter_day
  FROM t)
SELECT pd.book_id, pd.guid, fy.year_code, pd.post_day, pd.enter_day,
       CAST(date_diff('day', fy.end_date, pd.enter_day) AS INTEGER) AS days_late
FROM pd JOIN fy ON fy.book_id = pd.book_id AND pd.post_day BETWEEN fy.start_date AND fy.end_date
WHERE pd.enter_day > fy.end_date
"""

CUSTOMER_SALES_SQL = """
SELECT l.book_id, fy.year_code, l.customer_id, CAST(SUM(l.value) AS DECIMAL(38,8)) AS value,
       count(DISTINCT l.invoice_id) AS n_invoices
FROM ledger l JOIN fy ON fy.book_id = l.book_id AND l.post_date BETWEEN fy.start_date AND fy.end_date
WHERE l.customer_id IS NOT NULL AND l.code >= 3000
GROUP BY l.book_id, fy.year_code, l.customer_id
"""

VENDOR_PURCHASES_SQL = """
SELECT l.book_id, fy.year_code, l.vendor_id, CAST(SUM(l.value) AS DECIMAL(38,8)) AS value,
       count(DISTINCT l.invoice_id) AS n_invoices
FROM ledger l JOIN fy ON fy.book_id = l.book_id AND l.post_date BETWEEN fy.start_date AND fy.end_date
WHERE l.vendor_id IS NOT NULL AND l.code >= 3000
GROUP BY l.book_id, fy.year_code, l.vendor_id
"""

OPEN_INVOICES_SQL = """
, ls AS (SELECT DISTINCT book_id, split_guid, lot_guid, value FROM ledger WHERE lot_guid IS NOT NULL)
, lots AS (SELECT book_id, lot_guid, SUM(value) AS open_amount, count(*) AS n_splits FROM ls GROUP BY book_id, lot_guid)
SELECT i.book_id, i.guid AS invoice_guid, i.id AS invoice_id, i.owner_guid,
       CAST(lots.open_amount AS DECIMAL(38,8)) AS open_amount, lots.n_splits
FROM i JOIN lots ON lots.book_id = i.book_id AND lots.lot_guid = i.post_lot
WHERE lots.open_amount <> 0
"""

HEADER_SCAN_SQL = """
SELECT DISTINCT book_id, line_no, line FROM book_headers
"""

HEADER_PERIOD_CONFLICTS_SQL = """
, h AS (SELECT DISTINCT book_id, line_no, line, regexp_replace(line, '\\r$', '') AS tx FROM book_headers)
, r AS (
  SELECT book_id, line_no, line,
         TRY_CAST(regexp_extract(tx, '^#RAR (-?[0-9]+) ([0-9]{8}) ([0-9]{8})$', 1) AS INTEGER) AS year_code,
         CAST(TRY_STRPTIME(regexp_extract(tx, '^#RAR (-?[0-9]+) ([0-9]{8}) ([0-9]{8})$', 2), '%Y%m%d') AS DATE) AS header_start,
         CAST(TRY_STRPTIME(regexp_extract(tx, '^#RAR (-?[0-9]+) ([0-9]{8}) ([0-9]{8})$', 3), '%Y%m%d') AS DATE) AS header_end
  FROM h WHERE regexp_full_match(tx, '#RAR (-?[0-9]+) ([0-9]{8}) ([0-9]{8})'))
SELECT r.book_id, r.line_no, r.line, r.year_code, r.header_start, r.header_end, fy.start_date, fy.end_date
FROM r LEFT JOIN fy ON fy.book_id = r.book_id AND fy.year_code = r.year_code
WHERE fy.start_date IS NULL OR r.header_start IS DISTINCT FROM fy.start_date
   OR r.header_end IS DISTINCT FROM fy.end_date
"""

SIE_DIMENSIONS_SQL = """
, b AS (SELECT DISTINCT book_id FROM fy)
SELECT book_id, CAST(1 AS BIGINT) AS position, '#DIM 8 Kund' AS line FROM b
UNION ALL SELECT book_id, 2, '#DIM 9 Leverantör' FROM b
UNION ALL SELECT book_id, 3, '#DIM 10 Faktura' FROM b
"""

UNUSUAL_VOUCHERS_SQL = """
, sp AS (SELECT DISTINCT book_id, tx_guid, split_guid, code, value FROM cy WHERE description IS NOT NULL)
, cs AS (SELECT book_id, tx_guid, code, SUM(value) AS value FROM sp GROUP BY ALL)
, pt AS (
  SELECT book_id, tx_guid, coalesce(SUM(value) FILTER (WHERE value > 0), 0) AS amount,
         coalesce(string_agg(code || CASE WHEN value > 0 THEN '+' ELSE '-' END, ' ' ORDER BY code) FILTER (WHERE value <> 0), '') AS pattern
  FROM cs GROUP BY book_id, tx_guid)
SELECT book_id, tx_guid, pattern, count(*) OVER (PARTITION BY book_id, pattern) AS n_same, amount FROM pt
WHERE NOT EXISTS (SELECT 1 FROM pt o WHERE o.pattern = pt.pattern AND o.book_id <> pt.book_id)
"""
