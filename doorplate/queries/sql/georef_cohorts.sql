WITH members AS (
    SELECT progressivo_accesso, min(release_id) AS cohort_release
    FROM first_addresses WHERE solid GROUP BY ALL
)
SELECT cohort_release, release_id, count(*) AS cohort_size,
       count(*) FILTER (solid) AS still_located, count(*) FILTER (NOT solid) AS lost,
       count(*) FILTER (solid IS NULL) AS absent
FROM members JOIN address_releases ON release_id >= cohort_release
LEFT JOIN first_addresses USING (release_id, progressivo_accesso)
GROUP BY ALL
