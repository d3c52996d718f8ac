SELECT codice_comune, min(release_id) AS first_seen,
       min(release_id) FILTER (located > 0) AS first_located,
       min(release_id) FILTER (100 * located >= 50 * num_civici) AS first_half,
       min(release_id) FILTER (100 * located >= 90 * num_civici) AS first_ninety,
       (strptime(first_ninety, '%Y%m%d')::DATE - strptime(first_located, '%Y%m%d')::DATE)::INTEGER
           AS days_to_ninety,
       count(*) FILTER (located = 0 AND earlier > 0) AS withdrawals
FROM (SELECT *, lag(located) OVER (PARTITION BY codice_comune ORDER BY release_id) AS earlier
      FROM address_tally)
GROUP BY codice_comune
