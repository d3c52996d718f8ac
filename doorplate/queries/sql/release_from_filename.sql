SELECT file_name, count(*) AS lines,
       CASE WHEN regexp_full_match(file_name, '(INDIR|STRAD)_ITA_[0-9]{8}\.csv')
            THEN file_name[11:18] END AS release_id
FROM dump_lines
GROUP BY file_name
