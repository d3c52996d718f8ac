WITH statuses AS (
    SELECT *, CASE located WHEN 0 THEN 'none' WHEN num_civici THEN 'full' ELSE 'partial' END AS status
    FROM address_tally
), moves AS (
    SELECT old_release, new_release, codice_comune,
           coalesce(min(status) FILTER (release_id = old_release), 'absent') AS old_status,
           coalesce(min(status) FILTER (release_id = new_release), 'absent') AS new_status,
           sum(if(release_id = new_release, located, -located)) AS delta
    FROM address_release_pairs JOIN statuses ON release_id IN (old_release, new_release)
    GROUP BY ALL
)
SELECT old_release, new_release, old_status, new_status, count(*) AS municipalities,
       sum(delta)::BIGINT AS delta_located
FROM moves
GROUP BY ALL
