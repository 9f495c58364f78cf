SELECT seller_id, count(*) AS months,
       CASE WHEN count(DISTINCT late_rate) > 1 AND count(DISTINCT avg_review_score) > 1
            THEN round(corr(late_rate, avg_review_score), 6) END AS correlation
FROM current_summary
WHERE isfinite(late_rate) AND isfinite(avg_review_score)
GROUP BY seller_id
HAVING count(*) >= 3
