WITH files AS (
    SELECT file_name, max(staged_at) AS staged_at, count(*) AS lines,
           list((line_no, line_text) ORDER BY line_no) AS content
    FROM stage_lines WHERE file_name LIKE '%.csv' GROUP BY file_name
)
SELECT file_name, first_value(file_name) OVER (PARTITION BY content ORDER BY staged_at, file_name) AS repeats_file,
       staged_at, lines
FROM files
QUALIFY file_name <> repeats_file
