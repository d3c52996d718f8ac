-- DuckDB's levenshtein counts bytes, so the single edit is stated on code points.
WITH named AS (
    SELECT release_id, codice_comune, count(*) AS n,
           regexp_replace(upper(trim(odonimo, ' ')), ' +', ' ', 'g') AS s
    FROM streets WHERE trim(odonimo, ' ') <> '' GROUP BY ALL
)
SELECT release_id, codice_comune, a.s AS name_a, b.s AS name_b, a.n AS rows_a, b.n AS rows_b
FROM named a JOIN named b USING (release_id, codice_comune)
WHERE CASE WHEN a.s < b.s AND levenshtein(a.s, b.s) <= 4 THEN
    list_bool_or(list_transform(range(length(a.s) + 1), lambda i:
        left(a.s, i) = left(b.s, i)
        AND (substr(a.s, i + 2) IN (substr(b.s, i + 1), substr(b.s, i + 2))
             OR substr(a.s, i + 1) = substr(b.s, i + 2)))) END
