WITH observed AS (
    SELECT codice_comune, 100 * located / num_civici AS pct,
           epoch(strptime(release_id, '%Y%m%d')) / 86400 AS t
    FROM address_tally
), lines AS (
    SELECT codice_comune, count(*)::INTEGER AS observations, covar_pop(pct, t) / var_pop(t) AS slope,
           avg(pct) AS mean_pct, avg(t) AS mean_t
    FROM observed GROUP BY ALL HAVING observations >= 3
), projected AS (
    SELECT *, (SELECT epoch(strptime(max(release_id), '%Y%m%d')) / 86400 + 180 FROM addresses) AS t
    FROM lines
)
SELECT codice_comune, observations, if(abs(365 * slope) < 1e-6, 0, 365 * slope) AS points_per_year,
       if(pct < 1e-6, 0, least(pct, 100)) AS forecast_pct
FROM (SELECT *, mean_pct + slope * (t - mean_t) AS pct FROM projected)
