SELECT release_id, progressivo_nazionale, house_number, suffix,
       count(DISTINCT progressivo_accesso) AS address_ids,
       min(progressivo_accesso) AS first_id, max(progressivo_accesso) AS last_id
FROM address_rows
WHERE progressivo_nazionale IS NOT NULL AND house_number IS NOT NULL
GROUP BY ALL
HAVING address_ids >= 2
