"""DuckDB statements of the vouchers, continuing ``BOOK_LEDGER_CTE``."""

VOUCHERS_CTE = """
, vch AS (
  SELECT book_id, tx_guid, post_date, description, count(*) AS n_lines,
         CAST(SUM(value) AS DECIMAL(38,8)) AS balance
  FROM cy WHERE description IS NOT NULL GROUP BY book_id, tx_guid, post_date, description)
, vn AS (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY post_date, description, tx_guid) AS ver_no
  FROM vch)
"""

VOUCHERS_SQL = VOUCHERS_CTE + """
SELECT book_id, tx_guid, post_date, description, n_lines, balance FROM vch
"""

VOUCHER_NUMBERS_SQL = VOUCHERS_CTE + """
SELECT book_id, ver_no, tx_guid, post_date, description FROM vn
"""

VOUCHER_LINES_SQL = VOUCHERS_CTE + """
SELECT cy.book_id, vn.ver_no,
       row_number() OVER (PARTITION BY cy.book_id, vn.ver_no
                          ORDER BY cy.code, cy.split_guid, cy.invoice_guid NULLS FIRST) AS line_no,
       cy.tx_guid, cy.split_guid, cy.invoice_guid, cy.code, cy.value, cy.memo, cy.customer_id, cy.vendor_id,
       cy.invoice_id
FROM cy JOIN vn ON vn.book_id = cy.book_id AND vn.tx_guid = cy.tx_guid
"""

IMBALANCED_VOUCHERS_SQL = VOUCHERS_CTE + """
SELECT book_id, ver_no, tx_guid, balance FROM vn WHERE abs(balance) > 0.001
"""

IMBALANCE_ALERTS_SQL = VOUCHERS_CTE + """
SELECT book_id, tx_guid, post_date, balance FROM vch WHERE abs(balance) > 0.001
"""
