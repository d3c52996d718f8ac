WITH RECURSIVE slots AS (
    SELECT DISTINCT progressivo_accesso AS id, progressivo_nazionale, house_number, suffix
    FROM address_rows WHERE progressivo_accesso IS NOT NULL
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM slots a JOIN slots b USING (progressivo_nazionale, house_number, suffix)
    WHERE a.id <> b.id
), reach AS (
    SELECT DISTINCT id, id AS member FROM slots
    UNION
    SELECT id, other FROM reach JOIN links ON one = member
)
SELECT id AS progressivo_accesso, min(member) AS lasting_id, count(*) AS group_size
FROM reach
GROUP BY ALL
