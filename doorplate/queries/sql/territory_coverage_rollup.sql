WITH areas AS (
    SELECT * FROM registry
    QUALIFY row_number() OVER (PARTITION BY codistat
        ORDER BY dataistituzione DESC NULLS LAST, idregione NULLS LAST, siglaprovincia NULLS LAST) = 1
), levels AS (
    SELECT release_id, codice_comune, present,
           unnest(['province', 'region', 'nation']) AS area_level,
           unnest([coalesce(r.idregione, '?'), coalesce(r.idregione, '?'), '*']) AS idregione,
           unnest([coalesce(r.siglaprovincia, '?'), '*', '*']) AS siglaprovincia
    FROM address_rows LEFT JOIN areas r ON codistat = codice_istat
)
SELECT release_id, area_level, idregione, siglaprovincia,
       count(DISTINCT codice_comune) AS municipalities, count(*) AS num_civici,
       count(*) FILTER (present) AS located,
       100 * count(*) FILTER (present) / count(*) AS coverage_pct
FROM levels
GROUP BY ALL
