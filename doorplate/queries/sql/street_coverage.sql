SELECT release_id, progressivo_nazionale, s.codice_comune, s.odonimo,
       count(a.row_ord) AS num_civici, count(*) FILTER (present) AS located,
       100 * count(*) FILTER (present) / nullif(count(a.row_ord), 0) AS coverage_pct,
       count(a.row_ord) - min(totale_accessi) AS declared_gap
FROM first_streets s LEFT JOIN address_rows a USING (release_id, progressivo_nazionale)
GROUP BY ALL
