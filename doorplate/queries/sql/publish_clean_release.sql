WITH street_codes AS (
    SELECT release_id, progressivo_nazionale, min(code) AS street_code
    FROM (SELECT *, nullif(upper(trim(codice_comune, ' ')), '') AS code FROM streets)
    GROUP BY ALL HAVING count(DISTINCT code) = 1
), coded AS (
    SELECT row_ord, release_id, progressivo_accesso,
           coalesce(nullif(upper(trim(codice_comune, ' ')), ''), street_code) AS code,
           CASE WHEN has_point THEN {'source': 'delivered', 'lon': x, 'lat': y}
                WHEN y BETWEEN 6 AND 19 AND x BETWEEN 35 AND 48
                THEN {'source': 'swapped', 'lon': y, 'lat': x} END AS own
    FROM address_rows LEFT JOIN street_codes USING (release_id, progressivo_nazionale)
    WHERE progressivo_accesso IS NULL OR row_ord IN (SELECT row_ord FROM first_addresses)
), placed AS (
    SELECT *, if(progressivo_accesso IS NULL, own, last_value(own IGNORE NULLS) OVER history) AS best
    FROM coded WHERE code IS NOT NULL
    WINDOW history AS (PARTITION BY progressivo_accesso ORDER BY release_id)
)
SELECT row_ord, release_id, progressivo_accesso, code AS codice_comune,
       coalesce(own.source, if(best IS NULL, 'none', 'earlier')) AS position_source,
       best.lon AS lon, best.lat AS lat
FROM placed
