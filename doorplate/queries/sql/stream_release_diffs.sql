SELECT * FROM national_diffs
