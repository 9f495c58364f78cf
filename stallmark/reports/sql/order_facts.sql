SELECT o.order_id, o.seller_id, o.month, o.late, count(*) FILTER (listed) AS lines,
       count(*) FILTER (listed AND l.seller_id IS DISTINCT FROM o.seller_id) AS other_seller_lines,
       count(*) FILTER (NOT listed) AS rejected_lines,
       CAST(round(sum(amount) FILTER (listed), 2) AS DOUBLE) AS revenue,
       (SELECT count(*) FROM silver_reviews r WHERE r.order_id = o.order_id) AS reviews,
       (SELECT avg(review_score) FROM silver_reviews r WHERE r.order_id = o.order_id) AS avg_review_score
FROM dated_orders o LEFT JOIN typed_lines l ON l.order_id = o.order_id
WHERE o.order_id IS NOT NULL
GROUP BY o.order_id, o.seller_id, o.month, o.late
