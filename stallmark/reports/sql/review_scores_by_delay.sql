SELECT CASE WHEN delivered_at IS NULL THEN 'undelivered' WHEN estimated_delivery_at IS NULL THEN 'no_estimate'
            WHEN late THEN 'late' ELSE 'on_time' END AS outcome,
       CAST(CASE outcome WHEN 'on_time' THEN 0
            WHEN 'late' THEN ceil((epoch_us(delivered_at) - epoch_us(estimated_delivery_at)) / 86400e6) END
            AS INTEGER) AS days_late,
       count(*) AS reviews, count(*) FILTER (review_score = 1) AS score_1,
       count(*) FILTER (review_score = 2) AS score_2, count(*) FILTER (review_score = 3) AS score_3,
       count(*) FILTER (review_score = 4) AS score_4, count(*) FILTER (review_score = 5) AS score_5,
       avg(review_score) AS avg_review_score
FROM silver_reviews JOIN silver_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
