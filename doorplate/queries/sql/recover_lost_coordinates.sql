SELECT a.release_id, progressivo_accesso, s.release_id AS source_release,
       s.coord_x_comune, s.coord_y_comune,
       (strptime(a.release_id, '%Y%m%d')::DATE - strptime(s.release_id, '%Y%m%d')::DATE)::INTEGER
           AS age_days
FROM first_addresses a JOIN first_addresses s USING (progressivo_accesso)
WHERE NOT a.solid AND s.solid AND s.release_id < a.release_id
QUALIFY s.release_id = max(s.release_id) OVER (PARTITION BY a.row_ord)
