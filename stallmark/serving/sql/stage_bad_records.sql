SELECT file_name, line_no,
       CASE WHEN NOT well_formed THEN 'not 8 well-formed fields'
            WHEN month IS NULL AND bare[3] IS NOT NULL THEN 'unreadable month'
            WHEN orders IS NULL AND bare[4] IS NOT NULL THEN 'unreadable orders'
            WHEN revenue IS NULL AND bare[5] IS NOT NULL THEN 'unreadable revenue'
            WHEN late_orders IS NULL AND bare[6] IS NOT NULL THEN 'unreadable late_orders'
            WHEN late_rate IS NULL AND bare[7] IS NOT NULL THEN 'unreadable late_rate'
            ELSE 'unreadable avg_review_score' END AS problem,
       line_text
FROM staged_records JOIN stage_lines USING (file_name, line_no)
WHERE NOT good
