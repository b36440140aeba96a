"""Independent SQL statements of the integrity reports (DuckDB dialect, views named after the tables)."""

_NULLS = "SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {t}"
_COLUMNS = {
    "store_customers": ["customer_id", "first_name", "last_name", "email", "signup_date", "country"],
    "catalog_products": ["product_id", "product_name", "category", "unit_price"],
    "store_orders": ["order_id", "customer_id", "order_date", "status"],
    "order_lines": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
}

NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _NULLS.format(t=t, c=c) for t, cols in _COLUMNS.items() for c in cols)

_DUPS = """SELECT '{t}' AS table_name, '{c}' AS key_column, CAST({c} AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS occurrences
FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"""

DUPLICATE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_DUPS.format(t=t, c=c) for t, c in [
    ("store_customers", "customer_id"), ("store_customers", "email"), ("catalog_products", "product_id"),
    ("store_orders", "order_id"), ("order_lines", "order_item_id")])

DOMAIN_VIOLATIONS_SQL = """
SELECT 'catalog_products' AS table_name, 'product_price' AS rule, product_id AS row_key,
       CAST(unit_price AS VARCHAR) AS bad_value FROM catalog_products WHERE unit_price < 0
UNION ALL
SELECT 'store_orders', 'order_status', order_id, status FROM store_orders
WHERE status NOT IN ('completed', 'pending', 'cancelled', 'refunded')
UNION ALL
SELECT 'order_lines', 'item_quantity', CAST(order_item_id AS VARCHAR), CAST(quantity AS VARCHAR)
FROM order_lines WHERE quantity <= 0
UNION ALL
SELECT 'order_lines', 'item_price', CAST(order_item_id AS VARCHAR), CAST(unit_price AS VARCHAR)
FROM order_lines WHERE unit_price < 0
"""

ORPHAN_VIOLATIONS_SQL = """
SELECT 'store_orders' AS table_name, 'customer_id' AS column_name, order_id AS row_key,
       customer_id AS missing_value
FROM store_orders o WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_lines', 'order_id', CAST(order_item_id AS VARCHAR), order_id
FROM order_lines i WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_lines', 'product_id', CAST(order_item_id AS VARCHAR), product_id
FROM order_lines i WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = i.product_id)
"""

CONTACT_VALIDATION_SQL = r"""
WITH t AS (
  SELECT message_id,
         COALESCE(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS name,
         COALESCE(regexp_replace(email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS email,
         COALESCE(regexp_replace(message, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS message
  FROM contact_messages
), e AS (
  SELECT message_id, list_filter([
           CASE WHEN name = '' THEN 'Name is required' END,
           CASE WHEN NOT regexp_full_match(email, '[^\s\pZ@]+@[^\s\pZ@]+\.[^\s\pZ@]+') THEN 'Invalid email address' END,
           CASE WHEN message = '' THEN 'Message cannot be empty' END], lambda x: x IS NOT NULL) AS errors
  FROM t
)
SELECT message_id, len(errors) = 0 AS valid, errors FROM e
"""
