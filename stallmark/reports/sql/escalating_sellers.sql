WITH periods AS (
    SELECT seller_id, order_purchase_ts < '2025-04-01' AS is_before, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (late) / orders AS late_share,
           sum(review_score) / count(review_score) AS score
    FROM silver_orders LEFT JOIN silver_reviews USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY seller_id, is_before
)
SELECT seller_id, b.orders AS orders_before, a.orders AS orders_after, b.late_share AS late_share_before,
       a.late_share AS late_share_after, b.score AS score_before, a.score AS score_after,
       (a.late_share > b.late_share AND a.score < b.score) IS TRUE AS escalating
FROM periods b JOIN periods a USING (seller_id)
WHERE b.is_before AND NOT a.is_before
