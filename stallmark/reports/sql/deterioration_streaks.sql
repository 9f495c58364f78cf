SELECT seller_id, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       min(late_rate_prev) AS late_rate_before, max(late_rate) AS late_rate_end,
       max(review_prev) AS score_before, min(avg_review_score) AS score_end
FROM (
    SELECT *, report_no - row_number() OVER (PARTITION BY seller_id ORDER BY month) AS streak
    FROM summary_comparisons WHERE worse
)
GROUP BY seller_id, streak
HAVING count(*) >= 2
