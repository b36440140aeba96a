"""Independent SQL statements of the store write jobs' results (DuckDB dialect)."""

from salesframe.plans.invoice_normalize_sql import (
    NORMALIZED_CUSTOMERS_SQL,
    NORMALIZED_ORDER_ITEMS_SQL,
    NORMALIZED_ORDERS_SQL,
    NORMALIZED_PRODUCTS_SQL,
)

ORDER_STATUS_UPDATE_SQL = """
SELECT order_id, customer_id, order_date,
       CASE WHEN status = 'pending' AND order_date < DATE '2025-06-01' THEN 'cancelled' ELSE status END AS status
FROM store_orders
"""

CASCADE_DELETE_ORDERS_SQL = """
SELECT i.* FROM order_lines i
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = i.order_id AND o.status = 'cancelled')
"""

RETAIL_INGEST_SQL = f"""
WITH c AS ({NORMALIZED_CUSTOMERS_SQL}), p AS ({NORMALIZED_PRODUCTS_SQL}),
o AS ({NORMALIZED_ORDERS_SQL}), i AS ({NORMALIZED_ORDER_ITEMS_SQL}),
counts AS (
  SELECT 1 AS pos, 'customers' AS table_name, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
                          OR signup_date IS NULL OR country IS NULL
                          OR customer_id IN (SELECT customer_id FROM c GROUP BY 1 HAVING COUNT(*) > 1)
                          OR email IN (SELECT email FROM c GROUP BY 1 HAVING COUNT(*) > 1)) AS bad
  FROM c
  UNION ALL
  SELECT 2, 'products', COUNT(*),
         COUNT(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL OR category IS NULL OR unit_price IS NULL
                          OR unit_price < 0
                          OR product_id IN (SELECT product_id FROM p GROUP BY 1 HAVING COUNT(*) > 1))
  FROM p
  UNION ALL
  SELECT 3, 'orders', COUNT(*),
         COUNT(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL
                          OR status NOT IN ('completed', 'cancelled')
                          OR customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL)
                          OR order_id IN (SELECT order_id FROM o GROUP BY 1 HAVING COUNT(*) > 1))
  FROM o
  UNION ALL
  SELECT 4, 'order_items', COUNT(*),
         COUNT(*) FILTER (WHERE order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
                          OR unit_price IS NULL OR quantity <= 0 OR unit_price < 0
                          OR order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)
                          OR product_id NOT IN (SELECT product_id FROM p WHERE product_id IS NOT NULL)
                          OR order_item_id IN (SELECT order_item_id FROM i GROUP BY 1 HAVING COUNT(*) > 1))
  FROM i
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(bad AS BIGINT) AS violating_rows,
       (SELECT MAX(bad) FROM counts) = 0 AS loaded
FROM counts
"""

# The sales of an audited export, which loads whole: its derived orders and items by month.
STORE_REFRESH_SQL = f"""
WITH o AS ({NORMALIZED_ORDERS_SQL}), i AS ({NORMALIZED_ORDER_ITEMS_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(quantity * unit_price) AS revenue,
       COUNT(DISTINCT order_id) AS orders, SUM(quantity) AS units
FROM o JOIN i USING (order_id) WHERE status = 'completed' GROUP BY 1
""".replace("FROM invoice_lines", "FROM audited_invoice_lines")
