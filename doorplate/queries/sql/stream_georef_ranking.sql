WITH named AS (
    SELECT codistat AS codice_istat, first(denominazione_it
               ORDER BY dataistituzione DESC NULLS LAST, denominazione_it NULLS LAST) AS comune
    FROM registry GROUP BY ALL
)
SELECT release_id,
       (row_number() OVER (PARTITION BY release_id
                           ORDER BY civici_georeferenziati DESC, codice_istat))::INTEGER AS place,
       codice_istat, comune, civici_georeferenziati
FROM georef_codes JOIN named USING (codice_istat)
QUALIFY place <= 20
