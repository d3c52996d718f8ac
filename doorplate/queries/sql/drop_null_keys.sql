SELECT row_ord, release_id, codice_comune, codice_istat, coord_x_comune, coord_y_comune
FROM addresses WHERE codice_comune IS NOT NULL
