SELECT old_release, new_release, n.progressivo_accesso, n.codice_comune,
       2 * 6371000 * asin(sqrt(sin(radians(n.y - o.y) / 2) ** 2
           + cos(radians(o.y)) * cos(radians(n.y)) * sin(radians(n.x - o.x) / 2) ** 2)) AS shift_m
FROM address_release_pairs
JOIN first_addresses o ON o.release_id = old_release AND o.has_point
JOIN first_addresses n ON n.release_id = new_release AND n.has_point
                      AND n.progressivo_accesso = o.progressivo_accesso
WHERE shift_m > 10
