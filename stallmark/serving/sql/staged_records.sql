-- Each record of the staged CSV files, typed, and whether it is good.
WITH split AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}') AS well_formed,
           [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM stage_lines
    WHERE file_name LIKE '%.csv' AND line_no <> 1
), cleaned AS (
    SELECT *, [nullif(nullif(f, ''), 'NULL') FOR f IN fields] AS texts,
           [nullif(nullif(trim(f), ''), 'NULL') FOR f IN fields] AS bare,
           [CASE WHEN regexp_full_match(f, '[+-]?\d+') THEN f END FOR f IN bare] AS integers,
           [CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(TRY_CAST(f AS DOUBLE)) THEN f END FOR f IN bare] AS numbers
    FROM split
)
SELECT file_name, line_no, texts[1] AS seller_id, texts[2] AS seller_state,
       CASE WHEN regexp_full_match(bare[3], '\d{4}-\d\d-\d\d') THEN TRY_CAST(bare[3] AS DATE) END AS month,
       TRY_CAST(integers[4] AS BIGINT) AS orders, TRY_CAST(numbers[5] AS DECIMAL(12, 2)) AS revenue,
       TRY_CAST(integers[6] AS BIGINT) AS late_orders, TRY_CAST(numbers[7] AS DOUBLE) AS late_rate,
       TRY_CAST(numbers[8] AS DOUBLE) AS avg_review_score,
       well_formed AND [f IS NULL FOR f IN bare[3:]] = [month IS NULL, orders IS NULL, revenue IS NULL,
           late_orders IS NULL, late_rate IS NULL, avg_review_score IS NULL] AS good,
       well_formed, bare
FROM cleaned
