SELECT old_release, new_release, unnest(['strade_per_comune', 'civici_per_comune']) AS metrica,
       unnest([o.strade_media, o.civici_media]) AS vecchia,
       unnest([n.strade_media, n.civici_media]) AS nuova
FROM (SELECT DISTINCT old_release, new_release FROM archived_diffs)
JOIN archive_fields o ON o.release_id = old_release
JOIN archive_fields n ON n.release_id = new_release
