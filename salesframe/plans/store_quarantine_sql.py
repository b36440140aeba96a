"""The rejected store rows as a DuckDB statement over the same tables, for comparison in tests."""

STORE_QUARANTINE_SQL = """
WITH people AS (SELECT DISTINCT customer_id, first_name, last_name, email, signup_date, country FROM store_customers),
customers AS (
    SELECT p.customer_id, CASE WHEN p.customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL
        OR signup_date IS NULL OR country IS NULL
        OR email IN (SELECT email FROM people WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT customer_id) > 1)
        THEN 'broken_rule' END AS reason
    FROM people p),
products AS (
    SELECT product_id, CASE WHEN product_id IS NULL OR product_name IS NULL OR category IS NULL OR unit_price IS NULL
        OR unit_price < 0 THEN 'broken_rule' END AS reason
    FROM catalog_products),
orders AS (
    SELECT o.order_id, CASE
        WHEN o.order_id IS NULL OR o.customer_id IS NULL OR order_date IS NULL OR status IS NULL
            OR status NOT IN ('pending', 'completed', 'cancelled', 'refunded') THEN 'broken_rule'
        WHEN c.customer_id IS NULL THEN 'missing_parent'
        WHEN c.reason IS NOT NULL THEN 'rejected_parent' END AS reason
    FROM store_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id),
lines AS (
    SELECT l.order_item_id, CASE
        WHEN l.order_item_id IS NULL OR l.order_id IS NULL OR l.product_id IS NULL OR l.quantity IS NULL
            OR l.unit_price IS NULL OR l.unit_price < 0 OR l.quantity <= 0 THEN 'broken_rule'
        WHEN o.order_id IS NULL OR p.product_id IS NULL THEN 'missing_parent'
        WHEN o.reason IS NOT NULL OR p.reason IS NOT NULL THEN 'rejected_parent' END AS reason
    FROM order_lines l LEFT JOIN orders o ON o.order_id = l.order_id LEFT JOIN products p ON p.product_id = l.product_id)
SELECT 'store_customers' AS table_name, customer_id AS row_key, reason FROM customers WHERE reason IS NOT NULL
UNION ALL SELECT 'catalog_products', product_id, reason FROM products WHERE reason IS NOT NULL
UNION ALL SELECT 'store_orders', order_id, reason FROM orders WHERE reason IS NOT NULL
UNION ALL SELECT 'order_lines', CAST(order_item_id AS VARCHAR), reason FROM lines WHERE reason IS NOT NULL
"""
