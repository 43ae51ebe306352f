"""DuckDB statements of the interchange-file lines, continuing ``BOOK_LEDGER_CTE``.

Positions come from plain ``row_number()`` over each book, an independent
check of the distributed numbering and the section arithmetic.
"""

from bokslut.operators.objects_sql import DIMENSION_OBJECTS_SQL
from bokslut.operators.statements_sql import ACCOUNT_SUMS_CTE
from bokslut.operators.vouchers_sql import VOUCHERS_CTE


def _q(col: str) -> str:
    return f"""('"' || replace(coalesce({col}, ''), '"', '\\"') || '"')"""


def _money(col: str) -> str:
    return f"CAST(CAST(round_even({col}, 2) AS DECIMAL(38,2)) AS VARCHAR)"


SIE_CTE = ACCOUNT_SUMS_CTE + VOUCHERS_CTE + DIMENSION_OBJECTS_SQL.replace(
    "\nSELECT book_id, row_number()", "\n, dobj AS (SELECT book_id, row_number()", 1).rstrip() + ")\n" + f"""
, coa AS (SELECT book_id, code, min(name) AS name FROM ledger GROUP BY book_id, code)
, s_accounts AS (
  SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY code) AS position,
         '#KONTO ' || CAST(code AS VARCHAR) || ' ' || {_q('name')} AS line FROM coa)
, s_ib AS (
  SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY year_code DESC, code) AS position,
         '#IB ' || CAST(year_code AS VARCHAR) || ' ' || CAST(code AS VARCHAR) || ' ' || {_money('coalesce(ob, 0)')}
         AS line FROM sums WHERE code < 3000)
, s_ub AS (
  SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY year_code DESC, code) AS position,
         '#UB ' || CAST(year_code AS VARCHAR) || ' ' || CAST(code AS VARCHAR) || ' ' || {_money('coalesce(cb, 0)')}
         AS line FROM sums WHERE code < 3000)
, s_res AS (
  SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY year_code DESC, code) AS position,
         '#RES ' || CAST(year_code AS VARCHAR) || ' ' || CAST(code AS VARCHAR) || ' ' || {_money('coalesce(mv, 0)')}
         AS line FROM sums WHERE code >= 3000)
, s_dims AS (
  SELECT book_id, CAST(p AS BIGINT) AS position, l AS line
  FROM (SELECT DISTINCT book_id FROM fy) b,
       (VALUES (1, '#DIM 8 Kund'), (2, '#DIM 9 Leverantör'), (3, '#DIM 10 Faktura')) d(p, l))
, s_objects AS (
  SELECT book_id, position, '#OBJEKT ' || CAST(dim AS VARCHAR) || ' ' || {_q('object_id')} || ' ' || {_q('label')}
         AS line FROM dobj)
, vl AS (
  SELECT cy.*, vn.ver_no,
         row_number() OVER (PARTITION BY cy.book_id, vn.ver_no
                            ORDER BY cy.code, cy.split_guid, cy.invoice_guid NULLS FIRST) AS line_no
  FROM cy JOIN vn ON vn.book_id = cy.book_id AND vn.tx_guid = cy.tx_guid)
, s_trans AS (
  SELECT book_id, ver_no, line_no,
         '#TRANS ' || CAST(code AS VARCHAR) || ' {{' || concat_ws(' ',
            CASE WHEN customer_id <> '' THEN '"8" ' || {_q('customer_id')} END,
            CASE WHEN vendor_id <> '' THEN '"9" ' || {_q('vendor_id')} END,
            CASE WHEN invoice_id <> '' THEN '"10" ' || {_q('invoice_id')} END)
         || '}} ' || {_money('value')} || ' ' || strftime(post_date, '%Y%m%d') || ' ' || {_q('memo')} AS line
  FROM vl)
, v_all AS (
  SELECT book_id, ver_no, 0 AS sub, 0 AS line_no,
         '#VER A ' || CAST(ver_no AS VARCHAR) || ' ' || strftime(post_date, '%Y%m%d') || ' ' || {_q('description')}
         AS line FROM vn
  UNION ALL SELECT book_id, ver_no, 1, 0, '{{' FROM vn
  UNION ALL SELECT book_id, ver_no, 2, line_no, line FROM s_trans
  UNION ALL SELECT book_id, ver_no, 3, 0, '}}' FROM vn)
, s_vouchers AS (
  SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY ver_no, sub, line_no) AS position, line
  FROM v_all)
, hb AS (SELECT DISTINCT book_id FROM book_headers)
, s_header AS (
  SELECT DISTINCT book_id, line_no AS position, line FROM book_headers)
, doc_parts AS (
  SELECT book_id, 0 AS section, 0 AS sub, position, line FROM s_header
  UNION ALL SELECT book_id, 1, 0, position, line FROM s_accounts
  UNION ALL SELECT book_id, 2, 0, position, line FROM s_ib
  UNION ALL SELECT book_id, 3, 0, position, line FROM s_ub
  UNION ALL SELECT book_id, 4, 0, position, line FROM s_res
  UNION ALL SELECT book_id, 5, 0, position, line FROM s_dims
  UNION ALL SELECT book_id, 6, 0, position, line FROM s_objects
  UNION ALL SELECT book_id, 7, 0, position, line FROM s_vouchers
  UNION ALL SELECT hb.book_id, s.section, 1, 0, '' FROM hb, range(0, 7) s(section))
"""

SIE_ACCOUNTS_SQL = SIE_CTE + "SELECT book_id, position, line FROM s_accounts\n"
SIE_OPENING_SQL = SIE_CTE + "SELECT book_id, position, line FROM s_ib\n"
SIE_CLOSING_SQL = SIE_CTE + "SELECT book_id, position, line FROM s_ub\n"
SIE_RESULTS_SQL = SIE_CTE + "SELECT book_id, position, line FROM s_res\n"
SIE_OBJECTS_SQL = SIE_CTE + "SELECT book_id, position, line FROM s_objects\n"
SIE_TRANSACTIONS_SQL = SIE_CTE + "SELECT book_id, ver_no, line_no, line FROM s_trans\n"
SIE_VOUCHERS_SQL = SIE_CTE + "SELECT book_id, position, line FROM s_vouchers\n"
SIE_DOCUMENT_SQL = SIE_CTE + """
SELECT d.book_id, row_number() OVER (PARTITION BY d.book_id ORDER BY section, sub, position) AS line_no, line
FROM doc_parts d JOIN hb ON hb.book_id = d.book_id
"""

# Amounts are read back from the printed balance lines.
INTERCHANGE_CHECK_SQL = SIE_CTE + r"""
, printed AS (
  SELECT book_id, split_part(line, ' ', 1) AS kind, CAST(split_part(line, ' ', 2) AS INT) AS year_code,
         split_part(line, ' ', 3) AS code, CAST(split_part(line, ' ', 4) AS DECIMAL(38,2)) AS amount
  FROM (SELECT * FROM s_ib UNION ALL SELECT * FROM s_ub UNION ALL SELECT * FROM s_res))
, posted AS (SELECT book_id, ver_no, CAST(code AS VARCHAR) AS code, CAST(round_even(value, 2) AS DECIMAL(38,2)) AS amount FROM vl)
, per_code AS (SELECT book_id, code, SUM(amount) AS amount FROM posted GROUP BY ALL)
, broken AS (
  SELECT book_id, 'voucher' AS rule, CAST(ver_no AS VARCHAR) AS subject, 0 AS expected, SUM(amount) AS found
  FROM posted GROUP BY ALL
  UNION ALL
  SELECT u.book_id, 'closing', u.code, i.amount + coalesce(p.amount, 0), u.amount
  FROM printed u JOIN printed i ON i.book_id = u.book_id AND i.code = u.code AND i.kind = '#IB' AND i.year_code = 0
  LEFT JOIN per_code p ON p.book_id = u.book_id AND p.code = u.code WHERE u.kind = '#UB' AND u.year_code = 0
  UNION ALL
  SELECT r.book_id, 'result', r.code, coalesce(p.amount, 0), r.amount
  FROM printed r LEFT JOIN per_code p ON p.book_id = r.book_id AND p.code = r.code WHERE r.kind = '#RES' AND r.year_code = 0
  UNION ALL
  SELECT i.book_id, 'opening', i.code, u.amount, i.amount
  FROM printed i JOIN printed u ON i.book_id = u.book_id AND i.code = u.code AND u.kind = '#UB' AND u.year_code = -1
  WHERE i.kind = '#IB' AND i.year_code = 0)
SELECT b.* FROM broken b JOIN hb ON hb.book_id = b.book_id WHERE expected <> found
"""
