WITH counts AS (
    SELECT file_name, count(*) FILTER (accepted) AS accepted_lines,
           count(*) FILTER (line_text = '') AS skipped_lines,
           count(*) FILTER (line_text <> '' AND NOT accepted) AS rejected_lines
    FROM dumps LEFT JOIN dump_records USING (file_name)
    WHERE header_text <> ''
    GROUP BY ALL
)
SELECT file_name, kind, release_id,
       CASE WHEN kind IS NULL THEN 'ignored'
            WHEN coalesce(f.header_text, '') = '' THEN 'empty'
            WHEN NOT sound THEN 'missing_columns'
            WHEN NOT complete THEN 'unpaired'
            ELSE 'ready' END AS status,
       accepted_lines, skipped_lines, rejected_lines
FROM dump_files f LEFT JOIN dumps USING (file_name) LEFT JOIN counts USING (file_name)
