SELECT release_id, x_e7, y_e7, count(DISTINCT progressivo_accesso) AS address_ids,
       count(DISTINCT progressivo_nazionale) AS street_ids,
       count(DISTINCT codice_comune) AS municipalities
FROM points
GROUP BY ALL
HAVING address_ids >= 5
