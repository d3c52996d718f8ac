SELECT release_id, codice_comune, num_strade, codice_istat, num_civici,
       located AS num_civici_con_coord
FROM street_tally FULL JOIN address_tally USING (release_id, codice_comune)
