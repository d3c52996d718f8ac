SELECT stat_code, count(*) FILTER (used) AS address_rows, count(*) FILTER (NOT used) AS registry_rows,
       CASE WHEN NOT bool_or(used) THEN 'unused'
            WHEN registry_rows = 1 THEN 'matched'
            WHEN registry_rows > 1 THEN 'ambiguous'
            WHEN ltrim(stat_code, '0') IN (SELECT ltrim(codistat, '0') FROM registry) THEN 'padding'
            ELSE 'unknown' END AS status
FROM (SELECT codice_istat AS stat_code, true AS used FROM addresses
      UNION ALL
      SELECT codistat, false FROM registry)
WHERE stat_code IS NOT NULL
GROUP BY stat_code
