"""DuckDB statements of receivables and payment times, continuing ``BOOK_LEDGER_CTE``."""

CUSTOMER_LOTS_CTE = """
, ls AS (SELECT DISTINCT book_id, split_guid, lot_guid, value, post_date FROM ledger WHERE lot_guid IS NOT NULL)
, lots AS (SELECT book_id, lot_guid, SUM(value) AS amount, min(post_date) AS first_day, max(post_date) AS last_day FROM ls GROUP BY ALL)
, cl AS (
  SELECT i.book_id, c.guid AS customer_guid, replace(c.id, chr(10), '') AS customer_id, replace(c.name, chr(10), '') AS customer_name,
         lots.amount, lots.last_day - lots.first_day AS days, fy.end_date - lots.first_day AS age
  FROM i JOIN c ON c.book_id = i.book_id AND c.guid = i.owner_guid JOIN lots ON lots.book_id = i.book_id AND lots.lot_guid = i.post_lot
  JOIN fy ON fy.book_id = i.book_id AND fy.year_code = 0)
"""

AGED_RECEIVABLES_SQL = CUSTOMER_LOTS_CTE + """
SELECT book_id, customer_guid, customer_id, customer_name, coalesce(SUM(amount) FILTER (WHERE age <= 30), 0) AS days_0_30,
       coalesce(SUM(amount) FILTER (WHERE age > 30 AND age <= 60), 0) AS days_31_60,
       coalesce(SUM(amount) FILTER (WHERE age > 60 AND age <= 90), 0) AS days_61_90,
       coalesce(SUM(amount) FILTER (WHERE age > 90), 0) AS days_over_90, SUM(amount) AS total, count(*) AS n_invoices
FROM cl WHERE amount <> 0 GROUP BY book_id, customer_guid, customer_id, customer_name
"""

PAYMENT_TIMES_SQL = CUSTOMER_LOTS_CTE + """
SELECT book_id, customer_guid, count(*) AS n_invoices, avg(days) AS mean_days, median(days) AS median_days, max(days) AS max_days
FROM cl WHERE amount = 0 GROUP BY book_id, customer_guid
"""
