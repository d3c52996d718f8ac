WITH anchors AS (
    SELECT release_id, progressivo_nazionale, house_number % 2 AS parity,
           first({'n': house_number, 'x': x, 'y': y} ORDER BY row_ord) AS anchor
    FROM points GROUP BY release_id, progressivo_nazionale, house_number
), enclosed AS (
    SELECT row_ord, release_id, house_number,
           max(anchor) FILTER (anchor.n <= house_number) AS lo,
           min(anchor) FILTER (anchor.n >= house_number) AS hi,
           coalesce((house_number - lo['n']) / nullif(hi['n'] - lo['n'], 0), 0) AS t
    FROM (SELECT *, house_number % 2 AS parity FROM address_rows WHERE NOT has_point)
    JOIN anchors USING (release_id, progressivo_nazionale, parity)
    GROUP BY row_ord, release_id, house_number
)
SELECT row_ord, release_id, house_number, lo.n AS lower_number, hi.n AS upper_number,
       lo.x + t * (hi.x - lo.x) AS lon, lo.y + t * (hi.y - lo.y) AS lat
FROM enclosed
WHERE lo IS NOT NULL AND hi IS NOT NULL
