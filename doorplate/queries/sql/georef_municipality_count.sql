SELECT release_id, comuni_con_civici_georef FROM national
