WITH pooled AS (
    SELECT release_id, codice_comune, loaded_at, true AS street, false AS present FROM streets
    UNION ALL
    SELECT release_id, codice_comune, loaded_at, false, present FROM address_rows
), marked AS (
    SELECT *, loaded_at > min(loaded_at) OVER (PARTITION BY release_id) + INTERVAL 48 HOUR AS late
    FROM pooled
)
SELECT release_id, codice_comune,
       count(*) FILTER (street AND NOT late) AS old_strade,
       count(*) FILTER (NOT street AND NOT late) AS old_civici,
       count(*) FILTER (present AND NOT late) AS old_con_coord,
       count(*) FILTER (street) AS num_strade,
       count(*) FILTER (NOT street) AS num_civici,
       count(*) FILTER (present) AS num_civici_con_coord
FROM marked
WHERE codice_comune IS NOT NULL
GROUP BY ALL
HAVING bool_or(late)
