SELECT release_id, 100 * tot_civici_con_coord / nullif(tot_civici, 0) AS perc_coord,
       100 * comuni_con_civici_georef / nullif(tot_comuni, 0) AS perc_comuni_geo
FROM national
