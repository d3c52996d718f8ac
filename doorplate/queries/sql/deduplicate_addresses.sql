WITH id_groups AS (
    SELECT min(row_ord) AS row_ord, count(*) AS copies,
           count(DISTINCT (codice_comune, codice_istat, progressivo_nazionale, odonimo, localita,
                           civico, esponente, coord_x_comune, coord_y_comune)) > 1 AS conflicting
    FROM addresses a
    GROUP BY release_id, progressivo_accesso, if(progressivo_accesso IS NULL, a.row_ord, NULL)
)
SELECT row_ord, release_id, progressivo_accesso, codice_comune, coord_x_comune, coord_y_comune,
       copies, conflicting
FROM id_groups JOIN addresses USING (row_ord)
