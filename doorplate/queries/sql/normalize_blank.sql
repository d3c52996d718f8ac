SELECT row_ord, trim(coalesce(coord_x_comune, ''), ' ') AS coord_x_comune,
       trim(coalesce(coord_y_comune, ''), ' ') AS coord_y_comune
FROM addresses
