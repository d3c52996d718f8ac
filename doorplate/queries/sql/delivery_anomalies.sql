WITH spans AS (
    SELECT codice_comune, min(release_id) AS earliest, max(release_id) AS latest
    FROM address_tally GROUP BY ALL
), filled AS (
    SELECT release_id, codice_comune, coalesce(num_civici, 0) AS num_civici
    FROM spans JOIN address_releases ON release_id BETWEEN earliest AND latest
    LEFT JOIN address_tally USING (release_id, codice_comune)
)
SELECT release_id, codice_comune,
       CASE WHEN num_civici = 0 THEN 'missing'
            WHEN num_civici < usual_civici / 2 THEN 'short'
            WHEN num_civici > usual_civici * 1.5 THEN 'inflated' END AS anomaly,
       num_civici, usual_civici
FROM (SELECT *, median(num_civici) OVER (PARTITION BY codice_comune) AS usual_civici FROM filled)
WHERE anomaly IS NOT NULL
