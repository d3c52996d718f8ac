WITH RECURSIVE held AS (
    SELECT DISTINCT release_id, codice_comune, progressivo_nazionale FROM streets
    WHERE codice_comune IS NOT NULL AND progressivo_nazionale IS NOT NULL
), retired AS (
    SELECT *, (SELECT min(release_id) FROM held WHERE release_id > last_release) AS next_release
    FROM (SELECT codice_comune, max(release_id) AS last_release FROM held GROUP BY ALL)
    WHERE last_release < (SELECT max(release_id) FROM held)
), votes AS (
    SELECT r.codice_comune, n.codice_comune AS heir, count(*) AS taken
    FROM retired r
    JOIN held o ON o.codice_comune = r.codice_comune AND o.release_id = last_release
    JOIN held n ON n.progressivo_nazionale = o.progressivo_nazionale AND n.release_id = next_release
    GROUP BY ALL
), links AS (
    SELECT codice_comune, last_release, first(heir ORDER BY taken DESC, heir) AS successor
    FROM retired LEFT JOIN votes USING (codice_comune) GROUP BY ALL
), walk AS (
    SELECT codice_comune, codice_comune AS reached, 0 AS steps FROM links
    UNION ALL
    SELECT walk.codice_comune, successor, steps + 1
    FROM walk JOIN links ON links.codice_comune = reached WHERE successor IS NOT NULL
)
SELECT codice_comune, last_release, successor, reached AS final_code, steps AS hops,
       reached NOT IN (SELECT codice_comune FROM retired) AS is_current
FROM links JOIN walk USING (codice_comune)
QUALIFY steps = max(steps) OVER (PARTITION BY codice_comune)
