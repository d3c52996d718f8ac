SELECT release_id, codice_comune, num_civici FROM address_tally
