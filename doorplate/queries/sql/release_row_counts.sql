SELECT release_id,
       count(*) FILTER (street) AS street_rows,
       count(*) FILTER (NOT street) AS address_rows,
       count(*) FILTER (street AND codice_comune IS NULL) AS uncoded_streets,
       count(*) FILTER (NOT street AND codice_comune IS NULL) AS uncoded_addresses
FROM (SELECT release_id, codice_comune, true AS street FROM streets
      UNION ALL
      SELECT release_id, codice_comune, false FROM addresses)
GROUP BY ALL
