SELECT a.row_ord AS address_row_ord, s.row_ord AS street_row_ord, release_id, s.odonimo,
       coalesce(a.codice_comune = s.codice_comune, false) AS same_municipality
FROM addresses a JOIN streets s USING (release_id, progressivo_nazionale)
WHERE a.loaded_at BETWEEN s.loaded_at - INTERVAL 24 HOUR AND s.loaded_at + INTERVAL 24 HOUR
