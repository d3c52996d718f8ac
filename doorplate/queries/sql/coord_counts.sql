SELECT release_id, codice_comune, located AS num_civici_con_coord FROM address_tally
