-- Every statement works out the revenue afresh, from the rows that had arrived by its close.
WITH arrivals AS (
    SELECT arrived_at FROM feed_sellers UNION SELECT arrived_at FROM feed_orders
    UNION SELECT arrived_at FROM feed_order_items
), statements AS (
    SELECT statement_month, statement_month + INTERVAL 1 MONTH + INTERVAL 14 DAY AS closes_at
    FROM (
        SELECT CAST(date_trunc('month', arrived_at) - to_months(unnest([0, 1])) AS DATE) AS statement_month FROM arrivals
        UNION SELECT month FROM order_versions WHERE month IS NOT NULL
    )
), known AS (
    SELECT statement_month, closes_at, order_id, month
    FROM order_versions JOIN statements ON _ingested_at < closes_at
    QUALIFY row_number() OVER (PARTITION BY statement_month, order_id ORDER BY place) = 1
), due AS (
    SELECT seller_id, statement_month, month, round(sum(amount), 2) AS revenue
    FROM typed_lines l JOIN known USING (order_id)
    JOIN (SELECT seller_id, min(arrived_at) AS listed_at FROM feed_sellers GROUP BY ALL) USING (seller_id)
    WHERE l._ingested_at < closes_at AND listed_at < closes_at AND month <= statement_month
    GROUP BY ALL
), grid AS (
    SELECT * FROM (SELECT DISTINCT seller_id, month FROM due) JOIN statements ON month <= statement_month
)
SELECT seller_id, statement_month, month, if(statement_month = month, 'regular', 'adjustment') AS kind,
       CAST(coalesce(revenue, 0)
            - coalesce(lag(revenue) OVER (PARTITION BY seller_id, month ORDER BY statement_month), 0) AS DOUBLE) AS amount,
       closes_at <= (SELECT max(arrived_at) FROM arrivals) AS closed
FROM grid LEFT JOIN due USING (seller_id, statement_month, month)
QUALIFY amount <> 0
