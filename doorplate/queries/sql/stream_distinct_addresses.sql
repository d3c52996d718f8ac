SELECT release_id, codice_comune, count(*) AS distinct_civici,
       count(*) FILTER (present) AS distinct_con_coord
FROM (SELECT DISTINCT * EXCLUDE (row_ord, loaded_at) FROM address_rows)
WHERE codice_comune IS NOT NULL
GROUP BY ALL
