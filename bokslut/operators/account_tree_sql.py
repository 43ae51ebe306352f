"""DuckDB statement of the account tree, continuing ``BOOK_LEDGER_CTE``; it walks up from each account."""

from bokslut.operators.journal_sql import POSTING_DATES_SQL, SPLIT_AMOUNTS_SQL

ACCOUNT_TREE_BALANCES_SQL = POSTING_DATES_SQL[:POSTING_DATES_SQL.rindex("SELECT book_id, guid")] + f"""
, amounts AS (SELECT s.account_guid, x.* FROM ({SPLIT_AMOUNTS_SQL}) x JOIN s USING (book_id, guid))
, tree AS (SELECT DISTINCT book_id, guid, parent_guid FROM accounts)
, own AS (
  SELECT tree.book_id, tree.guid, coalesce(SUM(x.value) FILTER (WHERE pd.post_day <= fy.end_date), 0) AS own
  FROM tree JOIN fy ON fy.book_id = tree.book_id AND fy.year_code = 0
  LEFT JOIN amounts x ON x.book_id = tree.book_id AND x.account_guid = tree.guid
  LEFT JOIN pd ON pd.book_id = x.book_id AND pd.guid = x.tx_guid GROUP BY tree.book_id, tree.guid)
, paths AS (
  WITH RECURSIVE up AS (
    SELECT book_id, guid AS below, parent_guid AS above FROM tree
    UNION SELECT up.book_id, up.below, tree.parent_guid FROM up JOIN tree ON tree.book_id = up.book_id AND tree.guid = up.above)
  SELECT * FROM up WHERE above <> below)
, sums AS (SELECT p.book_id, p.above AS guid, SUM(own.own) AS own, count(*) AS n
           FROM paths p JOIN own ON own.book_id = p.book_id AND own.guid = p.below GROUP BY p.book_id, p.above)
SELECT own.book_id, own.guid, own.own AS own_balance, own.own + coalesce(sums.own, 0) AS total_balance, coalesce(n, 0) AS n_below
FROM own LEFT JOIN sums USING (book_id, guid)
"""
