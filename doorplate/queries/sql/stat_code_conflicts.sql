WITH votes AS (
    SELECT release_id, codice_comune, codice_istat AS code, count(*) AS n
    FROM (SELECT * FROM streets UNION ALL BY NAME SELECT * FROM addresses)
    WHERE codice_comune IS NOT NULL AND codice_istat IS NOT NULL
    GROUP BY ALL
)
SELECT release_id, codice_comune, codice_istat AS first_street_code,
       first(code ORDER BY n DESC, code) AS main_code, count(*) AS distinct_codes,
       (sum(n) - max(n))::BIGINT AS dissenting_rows
FROM votes LEFT JOIN street_tally USING (release_id, codice_comune)
GROUP BY release_id, codice_comune, codice_istat
HAVING distinct_codes > 1 OR codice_istat IS NULL
