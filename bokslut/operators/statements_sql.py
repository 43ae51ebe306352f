"""DuckDB statements of the period reports, continuing ``BOOK_LEDGER_CTE``."""

ACCOUNT_SUMS_CTE = """
, used AS (SELECT DISTINCT book_id, code FROM ledger)
, grid AS (SELECT u.book_id, u.code, fy.year_code, fy.start_date, fy.end_date
           FROM used u JOIN fy ON fy.book_id = u.book_id)
, sums AS (
  SELECT g.book_id, g.code, g.year_code,
         SUM(l.value) FILTER (WHERE l.post_date < g.start_date) AS ob,
         SUM(l.value) FILTER (WHERE l.post_date <= g.end_date) AS cb,
         SUM(l.value) FILTER (WHERE l.post_date BETWEEN g.start_date AND g.end_date) AS mv
  FROM grid g JOIN ledger l ON l.book_id = g.book_id AND l.code = g.code
  GROUP BY g.book_id, g.code, g.year_code)
"""

OPENING_BALANCES_SQL = ACCOUNT_SUMS_CTE + """
SELECT book_id, year_code, code, CAST(ob AS DECIMAL(38,8)) AS value FROM sums
WHERE code < 3000 AND ob IS NOT NULL
"""

CLOSING_BALANCES_SQL = ACCOUNT_SUMS_CTE + """
SELECT book_id, year_code, code, CAST(cb AS DECIMAL(38,8)) AS value FROM sums
WHERE code < 3000 AND cb IS NOT NULL
"""

PROFIT_LOSS_SQL = ACCOUNT_SUMS_CTE + """
SELECT book_id, year_code, code, CAST(mv AS DECIMAL(38,8)) AS value FROM sums
WHERE code >= 3000 AND mv IS NOT NULL
"""

DENSE_BALANCES_SQL = ACCOUNT_SUMS_CTE + """
SELECT book_id, 'IB' AS kind, year_code, code, CAST(coalesce(ob, 0) AS DECIMAL(38,8)) AS value
FROM sums WHERE code < 3000
UNION ALL
SELECT book_id, 'UB', year_code, code, CAST(coalesce(cb, 0) AS DECIMAL(38,8)) FROM sums WHERE code < 3000
UNION ALL
SELECT book_id, 'RES', year_code, code, CAST(coalesce(mv, 0) AS DECIMAL(38,8)) FROM sums WHERE code >= 3000
"""

TRIAL_BALANCE_SQL = ACCOUNT_SUMS_CTE + """
SELECT book_id, year_code, code,
       CAST(CASE WHEN code < 3000 THEN coalesce(ob, 0) ELSE 0 END AS DECIMAL(38,8)) AS opening,
       CAST(coalesce(mv, 0) AS DECIMAL(38,8)) AS movement,
       CAST(CASE WHEN code < 3000 THEN coalesce(ob, 0) ELSE 0 END + coalesce(mv, 0) AS DECIMAL(38,8)) AS closing
FROM sums
"""

BALANCE_SUMMARY_SQL = ACCOUNT_SUMS_CTE + """
, agg AS (
  SELECT fy.book_id, fy.year_code,
         coalesce(SUM(cb) FILTER (WHERE code < 2000), 0) AS assets,
         coalesce(SUM(cb) FILTER (WHERE code >= 2000 AND code < 3000), 0) AS eq
  FROM fy LEFT JOIN sums ON sums.book_id = fy.book_id AND sums.year_code = fy.year_code
  GROUP BY fy.book_id, fy.year_code)
SELECT book_id, year_code, CAST(assets AS DECIMAL(38,8)) AS assets, CAST(eq AS DECIMAL(38,8)) AS equity_liabilities,
       CAST(assets + eq AS DECIMAL(38,8)) AS computed_result
FROM agg
"""

NET_RESULT_SQL = ACCOUNT_SUMS_CTE + """
SELECT fy.book_id, fy.year_code, CAST(coalesce(SUM(mv) FILTER (WHERE code >= 3000), 0) AS DECIMAL(38,8)) AS value
FROM fy LEFT JOIN sums ON sums.book_id = fy.book_id AND sums.year_code = fy.year_code
GROUP BY fy.book_id, fy.year_code
"""

CHART_OF_ACCOUNTS_SQL = """
SELECT book_id, code, min(name) AS name FROM ledger GROUP BY book_id, code
"""

USED_ACCOUNTS_SQL = """
SELECT DISTINCT book_id, code, CASE WHEN code < 3000 THEN 'balance' ELSE 'result' END AS class FROM ledger
"""

ACCOUNT_MONTHLY_MOVEMENTS_SQL = """
SELECT book_id, code, last_day(post_date) AS month, CAST(SUM(value) AS DECIMAL(38,8)) AS value,
       count(*) AS n_rows
FROM ledger GROUP BY book_id, code, last_day(post_date)
"""

FISCAL_PERIODS_SQL = """
, chk AS (
  SELECT book_id,
         count(*) FILTER (WHERE year_code = 0) = 1 AND count(*) FILTER (WHERE year_code = -1) = 1
         AND bool_and(start_date <= end_date) FILTER (WHERE year_code IN (0, -1))
         AND min(end_date) FILTER (WHERE year_code = -1) < min(start_date) FILTER (WHERE year_code = 0) AS valid
  FROM fy GROUP BY book_id)
SELECT fy.book_id, fy.year_code, fy.start_date, fy.end_date, CAST(year(fy.end_date) AS INTEGER) AS year_label,
       coalesce(chk.valid, false) AS valid
FROM fy JOIN chk ON chk.book_id = fy.book_id
"""

ACCOUNT_DAILY_BALANCES_SQL = """
, days AS (
  SELECT u.book_id, u.code, CAST(unnest(generate_series(fy.start_date, fy.end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT book_id, code FROM ledger WHERE code < 3000) u JOIN fy ON fy.book_id = u.book_id AND fy.year_code = 0)
, daily AS (SELECT book_id, code, post_date AS day, SUM(value) AS value FROM ledger GROUP BY ALL)
, running AS (SELECT *, SUM(value) OVER (PARTITION BY book_id, code ORDER BY day) AS balance FROM daily)
SELECT d.book_id, d.code, d.day, CAST(coalesce(m.value, 0) AS DECIMAL(38,8)) AS movement,
       CAST(coalesce(r.balance, 0) AS DECIMAL(38,8)) AS balance
FROM days d LEFT JOIN daily m USING (book_id, code, day)
ASOF LEFT JOIN running r ON r.book_id = d.book_id AND r.code = d.code AND r.day <= d.day
"""

CASH_FLOW_SQL = """
, moved AS (
  SELECT *, last_day(post_date) AS month, code BETWEEN 1900 AND 1999 AS cash FROM ledger l WHERE EXISTS (
    SELECT 1 FROM ledger x WHERE x.book_id = l.book_id AND x.tx_guid = l.tx_guid AND x.code BETWEEN 1900 AND 1999))
, explained AS (SELECT book_id, month, code, -SUM(value) AS value FROM moved WHERE NOT cash GROUP BY ALL)
, rest AS (
  SELECT c.book_id, c.month, c.value - coalesce(e.value, 0) AS value
  FROM (SELECT book_id, month, SUM(value) AS value FROM moved WHERE cash GROUP BY ALL) c
  LEFT JOIN (SELECT book_id, month, SUM(value) AS value FROM explained GROUP BY ALL) e USING (book_id, month))
SELECT book_id, month, code, value FROM explained UNION ALL SELECT book_id, month, NULL, value FROM rest WHERE value <> 0
"""
