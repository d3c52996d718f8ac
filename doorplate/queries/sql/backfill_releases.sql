SELECT * FROM national_diffs WHERE old_release IS NOT NULL
