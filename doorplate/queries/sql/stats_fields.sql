SELECT * EXCLUDE (data_elaborazione) FROM archive_fields
UNION ALL BY NAME
SELECT *, 'ok' AS status, 'INDIR_ITA_' || release_id || '.parquet' AS file_indirizzi,
       'STRAD_ITA_' || release_id || '.parquet' AS file_strade
FROM national
