SELECT release_id, tot_comuni, tot_strade, tot_civici, tot_civici_con_coord, comuni_con_civici_georef
FROM national
