WITH loads AS (
    SELECT *, (orders, revenue, late_orders, late_rate, avg_review_score) AS figures
    FROM serving_rows
    WHERE seller_id IS NOT NULL AND month IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY seller_id, month, loaded_at)
), changes AS (
    SELECT * FROM loads
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY seller_id, month ORDER BY loaded_at)
)
SELECT seller_id, month, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, orders, revenue, late_orders, late_rate, avg_review_score
FROM changes
WINDOW w AS (PARTITION BY seller_id, month ORDER BY loaded_at)
