WITH o AS (SELECT * FROM address_release_pairs JOIN first_addresses ON release_id = old_release),
     n AS (SELECT * FROM address_release_pairs JOIN first_addresses ON release_id = new_release)
SELECT old_release, new_release, progressivo_accesso,
       CASE WHEN o.row_ord IS NULL THEN 'added' WHEN n.row_ord IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           if(o.codice_comune IS DISTINCT FROM n.codice_comune, 'codice_comune', NULL),
           if(o.codice_istat IS DISTINCT FROM n.codice_istat, 'codice_istat', NULL),
           if(o.progressivo_nazionale IS DISTINCT FROM n.progressivo_nazionale,
              'progressivo_nazionale', NULL),
           if(o.odonimo IS DISTINCT FROM n.odonimo, 'odonimo', NULL),
           if(o.localita IS DISTINCT FROM n.localita, 'localita', NULL),
           if(o.civico IS DISTINCT FROM n.civico, 'civico', NULL),
           if(o.esponente IS DISTINCT FROM n.esponente, 'esponente', NULL),
           if(o.coord_x_comune IS DISTINCT FROM n.coord_x_comune, 'coord_x_comune', NULL),
           if(o.coord_y_comune IS DISTINCT FROM n.coord_y_comune, 'coord_y_comune', NULL))
       END AS changed_columns
FROM o FULL JOIN n USING (old_release, new_release, progressivo_accesso)
WHERE changed_columns IS DISTINCT FROM ''
