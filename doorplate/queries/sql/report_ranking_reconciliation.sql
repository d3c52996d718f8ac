SELECT release_id,
       count(*) FILTER (present AND codice_comune IS NOT NULL) AS report_total,
       count(*) FILTER (present AND codice_comune IS NOT NULL AND NOT solid) AS blank_rows,
       count(*) FILTER (solid AND codice_comune IS NULL) AS uncoded_rows,
       count(*) FILTER (solid AND hits = 0) AS unmatched_rows,
       sum(if(solid AND hits > 0, hits - 1, 0))::BIGINT AS extra_matches,
       sum(if(solid, hits, 0))::BIGINT AS ranking_total
FROM (SELECT *, (SELECT count(*) FROM registry WHERE codistat = codice_istat) AS hits
      FROM address_rows)
GROUP BY ALL
