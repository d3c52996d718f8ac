SELECT release_id, coalesce(provincia, 'unknown') AS provincia, progressivo_accesso, codice_istat,
       odonimo, civico, esponente, x AS lon, y AS lat
FROM first_addresses LEFT JOIN open_provinces USING (codice_istat)
WHERE has_point
