SELECT line_ord, release_id, accepted, record['CODICE_COMUNE'] AS codice_comune,
       record['CODICE_ISTAT'] AS codice_istat, record['COORD_X_COMUNE'] AS coord_x_comune,
       record['COORD_Y_COMUNE'] AS coord_y_comune
FROM dump_records
WHERE kind = 'addresses' AND sound AND line_text <> ''
