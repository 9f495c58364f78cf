SELECT seller_id, count(*) AS months, round(regr_slope(revenue, x), 6) AS monthly_trend,
       last_day(max(month)) + 1 AS forecast_month, round(regr_intercept(revenue, x), 6) AS forecast_revenue
FROM (
    SELECT *, date_diff('month', max(month) OVER (PARTITION BY seller_id), month) - 1 AS x
    FROM current_summary WHERE revenue IS NOT NULL
)
GROUP BY seller_id
HAVING count(DISTINCT x) >= 3
