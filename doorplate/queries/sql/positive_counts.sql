SELECT release_id, codice_comune, 'num_strade' AS measure, num_strade AS size FROM street_tally
UNION ALL
SELECT release_id, codice_comune, 'num_civici', num_civici FROM address_tally
