WITH runs AS (
    SELECT progressivo_accesso, ordinal,
           struct_pack(codice_comune, progressivo_nazionale, civico, esponente, coord_x_comune,
                       coord_y_comune) AS held,
           ordinal - row_number() OVER (PARTITION BY progressivo_accesso, held ORDER BY ordinal) AS run
    FROM first_addresses JOIN address_releases USING (release_id)
), versions AS (
    SELECT progressivo_accesso, held, run, min(ordinal) AS opened, max(ordinal) + 1 AS closed
    FROM runs GROUP BY ALL
)
SELECT progressivo_accesso, f.release_id AS valid_from, t.release_id AS valid_to, held.*
FROM versions
JOIN address_releases f ON f.ordinal = opened
LEFT JOIN address_releases t ON t.ordinal = closed
