SELECT release_id, codice_comune, row_number() OVER ordered AS place, missing,
       (sum(missing) OVER ordered)::BIGINT AS running_missing,
       100 * (sum(located) OVER whole + running_missing) / sum(num_civici) OVER whole
           AS reachable_pct
FROM (SELECT *, num_civici - located AS missing FROM address_tally)
WINDOW whole AS (PARTITION BY release_id),
       ordered AS (PARTITION BY release_id ORDER BY missing DESC, codice_comune)
QUALIFY missing > 0
