WITH pairs AS (
    SELECT lag(release_id) OVER (ORDER BY release_id) AS old_release, release_id AS new_release
    FROM (SELECT DISTINCT release_id FROM streets)
    QUALIFY old_release IS NOT NULL
), o AS (SELECT * FROM pairs JOIN first_streets ON release_id = old_release),
   n AS (SELECT * FROM pairs JOIN first_streets ON release_id = new_release)
SELECT old_release, new_release, progressivo_nazionale,
       CASE WHEN o.row_ord IS NULL THEN 'added'
            WHEN n.row_ord IS NULL THEN 'removed'
            WHEN o.codice_comune IS DISTINCT FROM n.codice_comune THEN 'moved'
            WHEN regexp_replace(upper(trim(o.odonimo, ' ')), ' +', ' ', 'g') IS DISTINCT FROM
                 regexp_replace(upper(trim(n.odonimo, ' ')), ' +', ' ', 'g') THEN 'renamed'
            WHEN o.odonimo IS DISTINCT FROM n.odonimo THEN 'respelled' END AS change_type,
       o.codice_comune AS old_code, n.codice_comune AS new_code,
       o.odonimo AS old_name, n.odonimo AS new_name
FROM o FULL JOIN n USING (old_release, new_release, progressivo_nazionale)
WHERE change_type IS NOT NULL
