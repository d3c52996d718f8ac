WITH moves AS (
    SELECT old_release, new_release, codice_comune,
           sum(if(release_id = new_release, located, -located))::BIGINT AS delta_located
    FROM address_release_pairs JOIN address_tally ON release_id IN (old_release, new_release)
    GROUP BY ALL
)
SELECT old_release, new_release, if(delta_located > 0, 'gain', 'loss') AS direction,
       (row_number() OVER (w ORDER BY abs(delta_located) DESC, codice_comune))::INTEGER AS place,
       codice_comune, delta_located, 100 * delta_located / sum(delta_located) OVER w AS share_pct
FROM moves
WHERE delta_located <> 0
WINDOW w AS (PARTITION BY new_release, delta_located > 0)
QUALIFY place <= 10
