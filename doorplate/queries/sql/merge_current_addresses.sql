SELECT progressivo_accesso, codice_comune, progressivo_nazionale, civico, esponente,
       coord_x_comune, coord_y_comune, min(release_id) OVER w AS first_release,
       release_id AS last_release, count(*) OVER w AS releases_seen,
       release_id = (SELECT max(release_id) FROM addresses) AS is_active
FROM first_addresses
WINDOW w AS (PARTITION BY progressivo_accesso)
QUALIFY release_id = max(release_id) OVER w
