WITH s AS (
    SELECT *, nullif(upper(trim(codice_comune, ' ')), '') AS cleaned FROM streets
), faulty AS (
    SELECT *, nullif(upper(trim(codice_comune, ' ')), '') AS own FROM addresses
    WHERE codice_comune IS NULL OR codice_comune IS DISTINCT FROM own
), tried AS (
    SELECT *,
           (SELECT if(count(DISTINCT cleaned) = 1, min(cleaned), NULL) FROM s
            WHERE s.release_id = a.release_id AND s.progressivo_nazionale = a.progressivo_nazionale)
               AS by_street,
           (SELECT if(count(DISTINCT cleaned) = 1, min(cleaned), NULL) FROM s
            WHERE s.release_id = a.release_id AND s.codice_istat = a.codice_istat) AS by_code
    FROM faulty a
)
SELECT row_ord, release_id, codice_comune, coalesce(own, by_street, by_code) AS repaired_code,
       CASE WHEN own IS NOT NULL THEN 'cleaned'
            WHEN by_street IS NOT NULL THEN 'street'
            WHEN by_code IS NOT NULL THEN 'stat_code'
            ELSE 'unresolved' END AS basis
FROM tried
