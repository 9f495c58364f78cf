SELECT now.seller_id, now.month, before.late_rate AS late_rate_prev, now.late_rate,
       before.avg_review_score AS review_prev, now.avg_review_score
FROM gold_seller_month now
ASOF JOIN gold_seller_month before ON now.seller_id = before.seller_id AND now.month > before.month
WHERE now.late_rate > before.late_rate AND now.avg_review_score < before.avg_review_score
