WITH centred AS (
    SELECT *, median(x) OVER w AS mx, median(y) OVER w AS my
    FROM points WHERE codice_comune IS NOT NULL
    WINDOW w AS (PARTITION BY release_id, codice_comune)
), measured AS (
    SELECT row_ord, release_id, codice_comune,
           2 * 6371000 * asin(sqrt(sin(radians(y - my) / 2) ** 2
               + cos(radians(my)) * cos(radians(y)) * sin(radians(x - mx) / 2) ** 2)) AS distance_m
    FROM centred
)
SELECT *, median(distance_m) OVER (PARTITION BY release_id, codice_comune) AS typical_m
FROM measured
QUALIFY distance_m > 5000 AND distance_m > 5 * typical_m
