SELECT *, 100 * delta / nullif(vecchia, 0) AS delta_pct,
       delta / (try_strptime(new_release, '%Y%m%d')::DATE
                - try_strptime(old_release, '%Y%m%d')::DATE) AS delta_per_day
FROM archived_diffs
