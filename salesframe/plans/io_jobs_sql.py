"""Independent SQL statements of the I/O jobs' results (DuckDB dialect): what each copy,
export or layout must read back as."""

CLUSTERED_STORE_WRITE_SQL = "SELECT order_id, customer_id, order_date, status FROM store_orders"

DATABASE_READ_SQL = CLUSTERED_STORE_WRITE_SQL

STORE_BULK_APPEND_SQL = "SELECT order_item_id, order_id, product_id, quantity, unit_price FROM order_lines"

DATABASE_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written, CAST(COUNT(*) AS BIGINT) AS rows_read "
    f"FROM {t}" for t in ("store_customers", "catalog_products", "store_orders", "order_lines"))
