SELECT release_id,
       (SELECT max(release_id) FROM archives WHERE release_id < a.release_id) AS latest_earlier,
       (SELECT max(release_id) FROM archives WHERE release_id <> a.release_id) AS latest_other
FROM archives a
