SELECT seller_id, CASE WHEN listed THEN 'kept' ELSE 'rejected' END AS destination, count(*) AS lines,
       count(*) - count(unit_price) AS unpriced_lines, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
FROM typed_lines
GROUP BY ALL
