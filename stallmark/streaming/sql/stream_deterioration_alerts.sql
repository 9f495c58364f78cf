SELECT seller_id, month, late_rate_prev, late_rate, review_prev, avg_review_score FROM summary_comparisons WHERE worse
