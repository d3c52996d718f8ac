-- The processing time is left out, since it differs from run to run.
SELECT *, 'INDIR_ITA_' || release_id || '.parquet' AS file_indirizzi,
       'STRAD_ITA_' || release_id || '.parquet' AS file_strade
FROM national
