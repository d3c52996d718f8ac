SELECT release_id, codice_comune, codice_istat FROM street_tally
