WITH placed AS (
    SELECT *, strptime(release_id, '%Y%m%d')::DATE AS released,
           rank() OVER (PARTITION BY release_id ORDER BY civici_georeferenziati DESC) AS place
    FROM georef_codes
), fitting AS (
    SELECT release_id, codice_istat, denominazione_it AS comune, siglaprovincia AS provincia
    FROM placed JOIN registry ON codistat = codice_istat
    WHERE (dataistituzione IS NULL OR dataistituzione <= released)
      AND (datacessazione IS NULL OR released <= datacessazione)
    QUALIFY row_number() OVER (PARTITION BY release_id, codice_istat
        ORDER BY dataistituzione DESC NULLS LAST, comune NULLS LAST, provincia NULLS LAST) = 1
)
SELECT release_id, codice_istat, comune, provincia, civici_georeferenziati, place
FROM placed LEFT JOIN fitting USING (release_id, codice_istat)
