SELECT release_id, codice_comune, num_strade IS NOT NULL AS in_streets,
       num_civici IS NOT NULL AS in_addresses
FROM street_tally FULL JOIN address_tally USING (release_id, codice_comune)
