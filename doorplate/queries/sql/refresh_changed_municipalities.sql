WITH copies AS (
    SELECT * EXCLUDE (row_ord, release_id, loaded_at),
           count(*) FILTER (release_id = old_release) AS o,
           count(*) FILTER (release_id = new_release) AS n
    FROM address_release_pairs JOIN addresses ON release_id IN (old_release, new_release)
    WHERE codice_comune IS NOT NULL
    GROUP BY ALL
)
SELECT old_release, new_release, codice_comune,
       CASE WHEN sum(o) = 0 THEN 'create' WHEN sum(n) = 0 THEN 'delete' ELSE 'replace' END AS refresh,
       sum(greatest(n - o, 0))::BIGINT AS rows_added,
       sum(greatest(o - n, 0))::BIGINT AS rows_removed,
       sum(least(o, n))::BIGINT AS rows_kept
FROM copies
GROUP BY ALL
HAVING bool_or(o <> n)
