WITH new_files AS (
    SELECT file_name, max(staged_at) AS staged_at
    FROM stage_lines ANTI JOIN serving_rows USING (file_name) GROUP BY ALL
)
SELECT r.* EXCLUDE (good, well_formed, bare)
FROM staged_records r JOIN new_files USING (file_name)
QUALIFY bool_and(good) OVER (PARTITION BY staged_at)
