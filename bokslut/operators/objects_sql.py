"""DuckDB statements of the current-year objects, continuing ``BOOK_LEDGER_CTE``."""

INVOICE_OBJECTS_SQL = """
SELECT DISTINCT book_id, invoice_id, customer_id, vendor_id FROM cy WHERE invoice_id IS NOT NULL
"""

CUSTOMER_INVOICES_SQL = """
SELECT DISTINCT book_id, invoice_id, customer_id FROM cy WHERE invoice_id IS NOT NULL AND customer_id IS NOT NULL
"""

VENDOR_BILLS_SQL = """
SELECT DISTINCT book_id, invoice_id, vendor_id FROM cy WHERE invoice_id IS NOT NULL AND vendor_id IS NOT NULL
"""

UNOWNED_INVOICES_SQL = """
SELECT DISTINCT book_id, invoice_id FROM cy
WHERE invoice_id IS NOT NULL AND customer_id IS NULL AND vendor_id IS NULL
"""

CUSTOMER_OBJECTS_SQL = """
SELECT DISTINCT book_id, customer_id, customer_name FROM cy
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
"""

VENDOR_OBJECTS_SQL = """
SELECT DISTINCT book_id, vendor_id, vendor_name FROM cy WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL
"""

DIMENSION_OBJECTS_SQL = """
, objs AS (
  SELECT DISTINCT book_id, 1 AS rk, 'customer' AS kind, 8 AS dim, customer_id AS object_id,
         'Kund: ' || customer_name AS label
  FROM cy WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
  UNION
  SELECT DISTINCT book_id, 2, 'vendor', 9, vendor_id, 'Leverantör: ' || vendor_name
  FROM cy WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL
  UNION
  SELECT DISTINCT book_id, 3, 'customer_invoice', 10, invoice_id, 'Kundfaktura: #' || invoice_id
  FROM cy WHERE invoice_id IS NOT NULL AND customer_id IS NOT NULL
  UNION
  SELECT DISTINCT book_id, 4, 'vendor_bill', 10, invoice_id, 'Leverantörsfaktura: #' || invoice_id
  FROM cy WHERE invoice_id IS NOT NULL AND vendor_id IS NOT NULL)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY rk, object_id, label) AS position,
       kind, CAST(dim AS INTEGER) AS dim, object_id, label
FROM objs
"""
