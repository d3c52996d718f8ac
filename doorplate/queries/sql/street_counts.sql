SELECT release_id, codice_comune, num_strade FROM street_tally
