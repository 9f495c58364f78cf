WITH shares AS (
    SELECT if(grouping(seller_id) = 0, 'late_share_by_seller', 'late_share_by_state') AS question,
           seller_state, seller_id, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(late_orders) AS BIGINT) AS late_orders
    FROM current_summary GROUP BY GROUPING SETS ((seller_state, seller_id), (seller_state))
)
SELECT question, seller_state, seller_id, month, revenue, rank_now, rank_prev, places_gained, orders, late_orders,
       late_orders / nullif(orders, 0) AS late_share, late_rate_prev, late_rate, review_prev, avg_review_score
FROM (
    SELECT * FROM shares
    UNION ALL BY NAME SELECT 'top_sellers' AS question, * FROM stream_top_sellers
    UNION ALL BY NAME SELECT 'deteriorating_sellers' AS question, * FROM stream_deterioration_alerts
)
