"""DuckDB statements of the VAT reports, continuing ``BOOK_LEDGER_CTE``."""

VAT_ROWS_CTE = """
, vat AS (SELECT book_id, code, last_day(post_date) AS month, value FROM ledger
          WHERE code IN (1650, 2611, 2612, 2614, 2641, 2645, 2650))
"""

VAT_DEBIT_CREDIT_SQL = VAT_ROWS_CTE + """
SELECT book_id, code, month,
       CAST(coalesce(SUM(value) FILTER (WHERE value > 0), 0) AS DECIMAL(38,8)) AS debit,
       CAST(coalesce(SUM(value) FILTER (WHERE value < 0), 0) AS DECIMAL(38,8)) AS credit,
       CAST(SUM(value) AS DECIMAL(38,8)) AS total
FROM vat GROUP BY book_id, code, month
"""

VAT_TOTALS_SQL = VAT_ROWS_CTE + """
SELECT book_id, code, month, CAST(SUM(value) AS DECIMAL(38,8)) AS value FROM vat GROUP BY book_id, code, month
"""

VAT_MONTH_NET_SQL = VAT_ROWS_CTE + """
, tot AS (SELECT book_id, code, month, SUM(value) AS value FROM vat GROUP BY book_id, code, month)
SELECT book_id, month, CAST(SUM(value) AS DECIMAL(38,8)) AS value, count(*) AS n_codes
FROM tot GROUP BY book_id, month
"""

VAT_RETURN_SQL = """
, vr AS (
  SELECT *, last_day(date_trunc('quarter', post_date) + INTERVAL 2 MONTH) AS quarter FROM ledger l
  WHERE code IN (2611, 2612, 2614, 2641, 2645) AND NOT EXISTS (
    SELECT 1 FROM ledger x WHERE x.book_id = l.book_id AND x.tx_guid = l.tx_guid AND x.code IN (1650, 2650)))
, q AS (SELECT book_id, quarter, coalesce(-SUM(value) FILTER (WHERE code < 2640), 0) AS output_vat,
               coalesce(SUM(value) FILTER (WHERE code > 2640), 0) AS input_vat FROM vr GROUP BY book_id, quarter)
SELECT *, output_vat - input_vat AS net_vat FROM q
"""
