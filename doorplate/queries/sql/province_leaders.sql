SELECT release_id, provincia, codice_istat,
       (rank() OVER (w ORDER BY civici_georeferenziati DESC))::INTEGER AS place,
       civici_georeferenziati,
       100 * civici_georeferenziati / sum(civici_georeferenziati) OVER w AS share_pct
FROM georef_codes JOIN open_provinces USING (codice_istat)
WINDOW w AS (PARTITION BY release_id, provincia)
QUALIFY place <= 3
