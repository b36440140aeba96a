"""Independent SQL statements of the invoice normalization, for checking the DataFrame versions.

DuckDB dialect over a view named invoice_lines. White space at the edges is
ASCII white space or a Unicode separator.
"""

_USABLE_LINES = r"""
WITH d AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id) AS copy_no FROM invoice_lines
  ) WHERE copy_no = 1
), p AS (
  SELECT line_id, description, country,
         regexp_replace(invoice, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS invoice_key,
         regexp_replace(stock_code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS stock_key,
         COALESCE(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(invoice_date, '%Y-%m-%dT%H:%M')) AS invoice_ts,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(trim(quantity) AS DECIMAL(38,10)) END AS quantity_num,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(trim(price) AS DECIMAL(38,10)) END AS price_num,
         CASE WHEN regexp_full_match(trim(customer_id), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(trim(customer_id) AS DECIMAL(38,10)) END AS customer_num
  FROM d
), u AS (
  SELECT line_id, invoice_key AS order_id, stock_key AS product_id,
         CAST(CAST(ROUND_EVEN(customer_num, 0) AS DECIMAL(38,0)) AS VARCHAR) AS customer_key,
         CASE WHEN invoice_key LIKE 'C%' THEN 'cancelled' ELSE 'completed' END AS status,
         ABS(quantity_num) AS quantity_abs, price_num, invoice_ts, description, country
  FROM p
  WHERE COALESCE(invoice_key, '') <> '' AND COALESCE(stock_key, '') <> ''
    AND invoice_ts IS NOT NULL AND quantity_num IS NOT NULL AND price_num IS NOT NULL
    AND quantity_num <> 0 AND customer_num IS NOT NULL
)
"""

NORMALIZED_CUSTOMERS_SQL = _USABLE_LINES + """
SELECT customer_key AS customer_id, '' AS first_name, '' AS last_name,
       'customer-' || customer_key || '@retail.local' AS email,
       CAST(MIN(invoice_ts) AS DATE) AS signup_date,
       arg_min(country, line_id) FILTER (WHERE country IS NOT NULL) AS country
FROM u GROUP BY customer_key
"""

NORMALIZED_PRODUCTS_SQL = _USABLE_LINES + """
SELECT product_id,
       arg_min(description, line_id) FILTER (WHERE description IS NOT NULL) AS product_name,
       arg_min(country, line_id) FILTER (WHERE country IS NOT NULL) AS category,
       CAST(ROUND(arg_min(price_num, line_id), 2) AS DECIMAL(12,2)) AS unit_price
FROM u GROUP BY product_id
"""

NORMALIZED_ORDERS_SQL = _USABLE_LINES + """
SELECT order_id, arg_min(customer_key, line_id) AS customer_id,
       CAST(MIN(invoice_ts) AS DATE) AS order_date, arg_min(status, line_id) AS status
FROM u GROUP BY order_id
"""

NORMALIZED_ORDER_ITEMS_SQL = _USABLE_LINES + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_id, product_id) AS BIGINT) AS order_item_id,
       order_id, product_id, quantity, unit_price
FROM (
  SELECT order_id, product_id, CAST(SUM(quantity_abs) AS INTEGER) AS quantity,
         CAST(ROUND(arg_min(price_num, line_id), 2) AS DECIMAL(12,2)) AS unit_price
  FROM u GROUP BY order_id, product_id
)
"""

REJECTED_INVOICE_LINES_SQL = _USABLE_LINES.replace("), u AS (", "), unused AS (") + """
SELECT line_id,
       CASE WHEN COALESCE(invoice_key, '') = '' THEN 'missing_invoice'
            WHEN COALESCE(stock_key, '') = '' THEN 'missing_stock_code'
            WHEN invoice_ts IS NULL THEN 'bad_invoice_date'
            WHEN quantity_num IS NULL THEN 'bad_quantity'
            WHEN price_num IS NULL THEN 'bad_price'
            WHEN quantity_num = 0 THEN 'zero_quantity'
            WHEN customer_num IS NULL THEN 'missing_customer' END AS reason
FROM p
WHERE COALESCE(invoice_key, '') = '' OR COALESCE(stock_key, '') = '' OR invoice_ts IS NULL
   OR quantity_num IS NULL OR price_num IS NULL OR quantity_num = 0 OR customer_num IS NULL
"""

_NUMBER = r"regexp_full_match(trim({c}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"
_MISSING = r"({c} IS NULL OR regexp_replace({c}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') = '')"
_PADDED = r"regexp_replace({c}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') <> {c}"


def _bad(c: str) -> str:
    if c in ("quantity", "price", "customer_id"):
        return f"NOT {_NUMBER.format(c=c)}"
    if c == "invoice_date":
        return ("COALESCE(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), "
                "try_strptime(invoice_date, '%Y-%m-%dT%H:%M')) IS NULL")
    return "FALSE"


EXPORT_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE {_MISSING.format(c=c)}) AS BIGINT) AS missing,
       CAST(COUNT(*) FILTER (WHERE NOT {_MISSING.format(c=c)} AND {_bad(c)}) AS BIGINT) AS unparseable,
       CAST(COUNT(*) FILTER (WHERE NOT {_MISSING.format(c=c)} AND {_PADDED.format(c=c)}) AS BIGINT) AS padded
FROM (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id) AS copy_no FROM invoice_lines)
      WHERE copy_no = 1)""" for c in ("invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                                      "customer_id", "country"))

INVOICE_CUSTOMER_REVENUE_SQL = _USABLE_LINES + """
SELECT customer_key AS customer_id,
       CAST(ROUND(SUM(CASE WHEN status = 'completed'
                           THEN CAST(quantity_abs AS DECIMAL(15,4)) * CAST(price_num AS DECIMAL(21,10)) ELSE 0 END), 6)
            AS DECIMAL(38,6)) AS revenue
FROM u GROUP BY customer_key
"""

REJECTED_REASON_SUMMARY_SQL = f"""
WITH rejected AS ({REJECTED_INVOICE_LINES_SQL}),
days AS (SELECT DISTINCT line_id, CAST(exported_at AT TIME ZONE 'UTC' AS DATE) AS export_day FROM invoice_lines)
SELECT export_day, reason, COUNT(*) AS lines FROM rejected JOIN days USING (line_id) GROUP BY export_day, reason
"""
