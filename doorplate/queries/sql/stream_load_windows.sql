SELECT release_id, make_timestamp(epoch_us(loaded_at) // 3600000000 * 3600000000) AS window_start,
       count(*) AS address_rows, count(*) FILTER (codice_comune IS NULL) AS uncoded_rows,
       count(*) FILTER (present) AS located_rows, count(DISTINCT codice_comune) AS municipalities
FROM address_rows
GROUP BY ALL
