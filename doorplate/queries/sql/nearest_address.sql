WITH located AS (
    SELECT release_id, progressivo_accesso, x, y FROM first_addresses WHERE has_point
), pairs AS (
    SELECT release_id, a.progressivo_accesso, b.progressivo_accesso AS other,
           2 * 6371000 * asin(sqrt(sin(radians(b.y - a.y) / 2) ** 2
               + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ** 2)) AS d
    FROM (SELECT *, floor(x * 200) + unnest([-1, 0, 1]) AS band FROM located) a
    JOIN (SELECT *, floor(x * 200) AS band FROM located) b USING (release_id, band)
    WHERE a.progressivo_accesso <> other AND abs(a.y - b.y) < 0.003 AND d <= 250
    QUALIFY d <= min(d) OVER (PARTITION BY release_id, a.progressivo_accesso) + 1e-6
)
SELECT release_id, progressivo_accesso, min(other) AS neighbour_id, arg_min(d, other) AS distance_m
FROM located LEFT JOIN pairs USING (release_id, progressivo_accesso)
GROUP BY ALL
