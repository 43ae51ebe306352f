"""DuckDB statement of the opening lines, continuing ``BOOK_LEDGER_CTE``."""

OPENING_LINES_SQL = """
, once AS (SELECT DISTINCT l.book_id, l.split_guid, s.account_guid, l.lot_guid, l.code, l.value
           FROM ledger l JOIN s ON s.book_id = l.book_id AND s.guid = l.split_guid AND s.tx_guid = l.tx_guid)
, lines AS (
  SELECT book_id, account_guid, lot_guid, code, SUM(value) AS value FROM once WHERE code < 3000 GROUP BY ALL
  UNION ALL SELECT book_id, NULL, NULL, NULL, SUM(value) FROM once WHERE code >= 3000 GROUP BY ALL)
SELECT lines.*, fy.end_date + 1 AS opening_day FROM lines JOIN fy ON fy.book_id = lines.book_id AND fy.year_code = 0 WHERE value <> 0
"""
