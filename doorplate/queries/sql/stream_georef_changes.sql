SELECT progressivo_accesso, (count(*) FILTER (solid AND NOT was))::INTEGER AS gains,
       (count(*) FILTER (was AND NOT solid))::INTEGER AS losses,
       max(release_id) FILTER (was <> solid) AS last_change, arg_max(solid, release_id) AS is_located
FROM (SELECT *, lag(solid) OVER (PARTITION BY progressivo_accesso ORDER BY release_id) AS was
      FROM first_addresses)
GROUP BY ALL
HAVING last_change IS NOT NULL
