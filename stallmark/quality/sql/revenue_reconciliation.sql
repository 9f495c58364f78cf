SELECT CAST(gold AS DOUBLE) AS gold_revenue, CAST(silver AS DOUBLE) AS silver_revenue,
       CAST(gold - silver AS DOUBLE) AS difference
FROM (
    SELECT (SELECT sum(CAST(revenue AS DECIMAL(27, 2))) FROM gold_seller_month) AS gold, round(sum(amount), 2) AS silver
    FROM typed_lines WHERE listed
)
