WITH sides AS (
    SELECT p.old_release, p.release_id AS new_release, r.* EXCLUDE (release_id),
           if(r.release_id = p.release_id, 1, -1) AS side
    FROM loaded_releases p JOIN report r ON r.release_id IN (p.old_release, p.release_id)
    WHERE p.old_release IS NOT NULL
)
SELECT old_release, new_release, codice_comune,
       CASE sum(side) WHEN 1 THEN 'new' WHEN -1 THEN 'gone' ELSE 'changed' END AS change_type,
       sum(side * num_strade)::BIGINT AS delta_strade,
       sum(side * num_civici)::BIGINT AS delta_civici,
       sum(side * num_civici_con_coord)::BIGINT AS delta_con_coord
FROM sides
GROUP BY ALL
HAVING delta_strade <> 0 OR delta_civici <> 0 OR delta_con_coord <> 0
