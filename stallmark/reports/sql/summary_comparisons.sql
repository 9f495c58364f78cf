-- Each summary row beside its seller's previous one.
SELECT *, row_number() OVER w AS report_no, lag(late_rate) OVER w AS late_rate_prev,
       lag(avg_review_score) OVER w AS review_prev,
       (late_rate > late_rate_prev AND avg_review_score < review_prev
        AND NOT (isnan(late_rate) OR isnan(late_rate_prev) OR isnan(avg_review_score) OR isnan(review_prev))
       ) IS TRUE AS worse
FROM current_summary
WINDOW w AS (PARTITION BY seller_id ORDER BY month)
