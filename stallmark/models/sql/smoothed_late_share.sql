WITH counts AS (
    SELECT seller_id, count(*) AS n, count(*) FILTER (late) AS k, sum(k) OVER () / sum(n) OVER () AS m
    FROM silver_orders WHERE order_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY seller_id
), dispersion AS (
    SELECT *, (sum(n * (k / n - m) ** 2) OVER () / nullif(m * (1 - m), 0) - count(*) OVER ())
              / nullif(sum(n) OVER () - count(*) OVER (), 0) AS r
    FROM counts
)
SELECT seller_id, n AS orders, k AS late_orders, m AS prior_share,
       1 / least(greatest(coalesce(r, 0), 0.001), 0.5) - 1 AS prior_orders,
       (k + prior_orders * m) / (n + prior_orders) AS smoothed_share
FROM dispersion
