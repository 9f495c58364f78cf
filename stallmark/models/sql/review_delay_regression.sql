SELECT seller_state, count(*) AS reviews,
       CASE WHEN count(DISTINCT x) > 1 THEN round(regr_intercept(y, x), 6) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 THEN round(regr_slope(y, x), 6) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN round(regr_r2(y, x), 6) END AS r_squared
FROM (
    SELECT seller_state, review_score AS y,
           greatest(epoch_us(delivered_at) - epoch_us(estimated_delivery_at), 0) / 86400e6 AS x
    FROM silver_reviews JOIN silver_orders USING (order_id) LEFT JOIN seller_states USING (seller_id)
    WHERE review_score BETWEEN 1 AND 5 AND delivered_at IS NOT NULL AND estimated_delivery_at IS NOT NULL
)
GROUP BY seller_state
