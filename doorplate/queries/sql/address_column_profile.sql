SELECT release_id, column_name, count(*) AS total_rows,
       count(*) FILTER (v IS NULL) AS null_rows,
       count(*) FILTER (v = '') AS empty_rows,
       count(*) FILTER (regexp_full_match(v, ' +')) AS blank_rows,
       count(*) FILTER (NOT regexp_full_match(v, ' +') AND (v LIKE ' %' OR v LIKE '% ')) AS padded_rows,
       count(DISTINCT v) AS distinct_values, max(length(v))::INTEGER AS max_length
FROM addresses UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    codice_comune, codice_istat, odonimo, localita, civico, esponente, coord_x_comune, coord_y_comune))
GROUP BY ALL
