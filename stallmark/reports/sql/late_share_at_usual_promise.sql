WITH deliveries AS (
    SELECT seller_id, late,
           (epoch_us(estimated_delivery_at) - epoch_us(order_purchase_ts)) // 1000000 AS promised,
           (epoch_us(delivered_at) - epoch_us(order_purchase_ts)) // 1000000 AS taken
    FROM silver_orders
    WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
      AND delivered_at >= order_purchase_ts AND estimated_delivery_at >= order_purchase_ts
)
SELECT seller_id, count(*) AS deliveries, avg(promised) / 86400 AS promised_days, avg(taken) / 86400 AS delivery_days,
       avg(CAST(late AS INTEGER)) AS late_share,
       avg(CAST(taken > (SELECT median(promised) FROM deliveries) AS INTEGER)) AS late_share_at_usual_promise
FROM deliveries
GROUP BY seller_id
