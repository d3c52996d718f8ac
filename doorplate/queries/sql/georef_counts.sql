SELECT * FROM georef_groups
