"""The marketing reports as DuckDB statements over the same tables, for comparison in tests."""

CUSTOMER_RFM_SQL = """
WITH bought AS (
    SELECT o.customer_id, o.order_date, sum(COALESCE(l.quantity * l.unit_price, 0)) AS amount
    FROM store_orders o JOIN order_lines l USING (order_id)
    WHERE o.status = 'completed' AND o.order_date IS NOT NULL
    GROUP BY o.order_id, o.customer_id, o.order_date),
buyers AS (
    SELECT customer_id, (SELECT max(order_date) FROM bought) - max(order_date) AS recency_days,
           count(*) AS orders, sum(amount) AS revenue
    FROM bought GROUP BY customer_id)
SELECT customer_id, recency_days, orders, revenue,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS revenue_score
FROM buyers
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
    SELECT order_id, list_sort(list(DISTINCT product_id)) AS products
    FROM order_lines WHERE order_id IN (SELECT order_id FROM store_orders WHERE status = 'completed')
    GROUP BY order_id),
held AS (SELECT order_id, unnest(products) AS product_id FROM baskets),
sold AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       count(*)::DOUBLE * (SELECT count(*) FROM baskets) / (any_value(sx.n)::DOUBLE * any_value(sy.n)) AS lift
FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN sold sx ON sx.product_id = x.product_id JOIN sold sy ON sy.product_id = y.product_id
GROUP BY x.product_id, y.product_id
"""
