"""DuckDB statement of the gaps in number series, continuing ``BOOK_LEDGER_CTE``."""

from bokslut.operators.journal_sql import POSTING_DATES_SQL

VOUCHER_NUMBER_GAPS_SQL = POSTING_DATES_SQL[:POSTING_DATES_SQL.rindex("SELECT book_id, guid")] + r"""
, numbered AS (
  SELECT t.book_id, fy.year_code, t.guid, t.num, regexp_replace(t.num, '[0-9]+$', '') AS series,
         CAST(regexp_extract(t.num, '[0-9]+$') AS BIGINT) AS number
  FROM t JOIN pd ON pd.book_id = t.book_id AND pd.guid = t.guid
         JOIN fy ON fy.book_id = t.book_id AND pd.post_day BETWEEN fy.start_date AND fy.end_date
  WHERE length(regexp_extract(t.num, '[0-9]+$')) BETWEEN 1 AND 18)
, used AS (
  SELECT book_id, year_code, series, number, count(*) AS n_same,
         number - 1 - lag(number) OVER (PARTITION BY book_id, year_code, series ORDER BY number) AS missing
  FROM numbered GROUP BY book_id, year_code, series, number)
SELECT book_id, year_code, guid, num, series, number, n_same, coalesce(missing, 0) AS missing_before
FROM numbered JOIN used USING (book_id, year_code, series, number)
WHERE n_same > 1 OR missing > 0
"""
