SELECT a.row_ord, release_id, progressivo_nazionale,
       CASE WHEN progressivo_nazionale IS NULL THEN 'no_street_id'
            WHEN s.row_ord IS NULL THEN 'unknown_street'
            WHEN a.codice_comune IS DISTINCT FROM s.codice_comune THEN 'other_municipality'
            WHEN a.odonimo IS DISTINCT FROM s.odonimo THEN 'other_name' END AS fault,
       s.row_ord AS street_row_ord
FROM addresses a LEFT JOIN first_streets s USING (release_id, progressivo_nazionale)
WHERE fault IS NOT NULL
