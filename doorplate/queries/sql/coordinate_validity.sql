WITH verdicts AS (
    SELECT release_id, codice_comune,
           CASE WHEN x_text = '' AND y_text = '' THEN 'missing'
                WHEN NOT solid THEN 'partial'
                WHEN x IS NULL OR y IS NULL THEN 'not_numeric'
                WHEN x = 0 OR y = 0 THEN 'zero'
                WHEN has_point THEN 'valid'
                WHEN y BETWEEN 6 AND 19 AND x BETWEEN 35 AND 48 THEN 'swapped'
                ELSE 'out_of_range' END AS verdict,
           count(*) AS n
    FROM address_rows WHERE codice_comune IS NOT NULL GROUP BY ALL
)
SELECT release_id, codice_comune, verdict, n AS address_rows,
       100 * n / sum(n) OVER (PARTITION BY release_id, codice_comune) AS share_pct
FROM verdicts
