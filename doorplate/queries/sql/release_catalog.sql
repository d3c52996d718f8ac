SELECT release_id, bool_or(source = 'stats') AS is_archived,
       bool_or(source = 'INDIR') AS has_address_dump, bool_or(source = 'STRAD') AS has_street_dump,
       bool_or(source = 'table') AS is_loaded
FROM (SELECT release_id, 'stats' AS source FROM archives
      UNION ALL
      SELECT release_id, 'table' FROM loaded_releases
      UNION ALL
      SELECT file_name[11:18], file_name[1:5] FROM dump_files
      WHERE regexp_full_match(file_name, '(INDIR|STRAD)_ITA_[0-9]{8}\.csv'))
GROUP BY ALL
