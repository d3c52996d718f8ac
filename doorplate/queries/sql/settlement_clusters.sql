WITH RECURSIVE placed AS (
    SELECT release_id, codice_comune, x_e7 // 10000 * 100000 + y_e7 // 10000 AS cell FROM points
), occupied AS (
    SELECT DISTINCT release_id, cell FROM placed
), touching AS (
    SELECT * FROM (
        SELECT *, cell + unnest([-100001, -100000, -99999, -1, 0, 1, 99999, 100000, 100001]) AS other
        FROM occupied)
    WHERE (release_id, other) IN (SELECT (release_id, cell) FROM occupied)
), reach AS (
    SELECT release_id, cell AS seed, cell FROM touching GROUP BY ALL HAVING min(other) = min(cell)
    UNION
    SELECT release_id, seed, other FROM reach JOIN touching USING (release_id, cell)
), anchors AS (
    SELECT release_id, cell, min(seed) AS anchor FROM reach GROUP BY ALL
)
SELECT release_id, (anchor // 100000)::INTEGER AS anchor_x, (anchor % 100000)::INTEGER AS anchor_y,
       count(DISTINCT cell) AS cells, count(*) AS address_rows,
       count(DISTINCT codice_comune) AS municipalities
FROM placed JOIN anchors USING (release_id, cell)
GROUP BY ALL
