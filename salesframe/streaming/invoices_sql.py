"""Independent SQL statements of the final tables of the streaming invoice jobs (DuckDB dialect)."""

from salesframe.plans.invoice_normalize_sql import _USABLE_LINES

STREAMING_INVOICE_DEDUP_SQL = """
SELECT * EXCLUDE (copy_no) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id) AS copy_no FROM invoice_lines
) WHERE copy_no = 1
"""

STREAMING_DAILY_REVENUE_SQL = _USABLE_LINES + """
SELECT CAST(invoice_ts AS DATE) AS invoice_day,
       CAST(SUM(quantity_abs * price_num) AS DOUBLE) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS invoices
FROM u WHERE status = 'completed'
GROUP BY 1
"""
