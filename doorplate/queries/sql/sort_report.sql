SELECT * FROM report ORDER BY release_id, codice_comune
