WITH by_code AS (
    SELECT release_id, cells_per_degree,
           (x_e7 * cells_per_degree // 10000000)::INTEGER AS cell_x,
           (y_e7 * cells_per_degree // 10000000)::INTEGER AS cell_y, codice_comune, count(*) AS n
    FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM points)
    GROUP BY ALL
)
SELECT release_id, cells_per_degree, cell_x, cell_y, sum(n)::BIGINT AS address_rows,
       first(codice_comune ORDER BY codice_comune IS NULL, n DESC, codice_comune) AS main_code
FROM by_code
GROUP BY ALL
