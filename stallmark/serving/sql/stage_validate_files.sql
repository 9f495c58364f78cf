SELECT file_name,
       CASE WHEN file_name NOT LIKE '%.csv' THEN 'skipped' WHEN bool_or(NOT good) THEN 'bad' ELSE 'good' END AS status,
       count(good) AS records, count(*) FILTER (NOT good) AS bad_records,
       min(line_no) FILTER (NOT good) AS first_bad_line
FROM stage_lines LEFT JOIN staged_records USING (file_name, line_no)
GROUP BY file_name
