-- Views that the other statements build on. Each statement is appended as the final query.
WITH
address_rows AS NOT MATERIALIZED (
    SELECT *,
           coalesce(coord_x_comune <> '' AND coord_y_comune <> '', false) AS present,
           replace(trim(coalesce(coord_x_comune, ''), ' '), ',', '.') AS x_text,
           replace(trim(coalesce(coord_y_comune, ''), ' '), ',', '.') AS y_text,
           x_text <> '' AND y_text <> '' AS solid,
           CASE WHEN regexp_full_match(x_text, '[0-9]+(\.[0-9]+)?') THEN x_text::DOUBLE END AS x,
           CASE WHEN regexp_full_match(y_text, '[0-9]+(\.[0-9]+)?') THEN y_text::DOUBLE END AS y,
           coalesce(x BETWEEN 6 AND 19 AND y BETWEEN 35 AND 48, false) AS has_point,
           CASE WHEN regexp_full_match(trim(civico, ' '), '[0-9]{1,9}')
                THEN trim(civico, ' ')::INTEGER END AS house_number,
           upper(trim(coalesce(esponente, ''), ' ')) AS suffix
    FROM addresses
),
points AS NOT MATERIALIZED (
    SELECT *,
           floor(try_cast(x_text AS DECIMAL(28, 24)) * 10000000)::BIGINT AS x_e7,
           floor(try_cast(y_text AS DECIMAL(28, 24)) * 10000000)::BIGINT AS y_e7
    FROM address_rows
    WHERE has_point
),
first_addresses AS NOT MATERIALIZED (
    SELECT * FROM address_rows
    WHERE progressivo_accesso IS NOT NULL
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY release_id, progressivo_accesso)
),
first_streets AS NOT MATERIALIZED (
    SELECT * FROM streets
    WHERE progressivo_nazionale IS NOT NULL
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY release_id, progressivo_nazionale)
),
address_releases AS NOT MATERIALIZED (
    SELECT release_id, row_number() OVER (ORDER BY release_id) AS ordinal
    FROM (SELECT DISTINCT release_id FROM addresses)
),
address_release_pairs AS NOT MATERIALIZED (
    SELECT o.release_id AS old_release, n.release_id AS new_release
    FROM address_releases o JOIN address_releases n ON n.ordinal = o.ordinal + 1
),
loaded_releases AS NOT MATERIALIZED (
    SELECT release_id, lag(release_id) OVER (ORDER BY release_id) AS old_release
    FROM (SELECT release_id FROM streets UNION SELECT release_id FROM addresses)
),
street_tally AS NOT MATERIALIZED (
    SELECT release_id, codice_comune, count(*) AS num_strade,
           first(codice_istat ORDER BY row_ord) AS codice_istat
    FROM streets WHERE codice_comune IS NOT NULL GROUP BY release_id, codice_comune
),
address_tally AS NOT MATERIALIZED (
    SELECT release_id, codice_comune, count(*) AS num_civici, count(*) FILTER (present) AS located
    FROM address_rows WHERE codice_comune IS NOT NULL GROUP BY ALL
),
report AS NOT MATERIALIZED (
    SELECT release_id, codice_comune, coalesce(num_strade, 0) AS num_strade,
           coalesce(num_civici, 0) AS num_civici, coalesce(located, 0) AS num_civici_con_coord,
           coalesce(codice_istat, '') AS codice_istat
    FROM street_tally FULL JOIN address_tally USING (release_id, codice_comune)
),
national AS NOT MATERIALIZED (
    SELECT release_id,
           count(codice_comune) AS tot_comuni,
           coalesce(sum(num_strade), 0)::BIGINT AS tot_strade,
           coalesce(sum(num_civici), 0)::BIGINT AS tot_civici,
           coalesce(sum(num_civici_con_coord), 0)::BIGINT AS tot_civici_con_coord,
           count(*) FILTER (num_civici_con_coord > 0) AS comuni_con_civici_georef,
           coalesce(avg(nullif(num_strade, 0)), 0) AS strade_media,
           coalesce(median(nullif(num_strade, 0)), 0) AS strade_mediana,
           coalesce(min(nullif(num_strade, 0)), 0) AS strade_min,
           coalesce(max(num_strade), 0) AS strade_max,
           coalesce(avg(nullif(num_civici, 0)), 0) AS civici_media,
           coalesce(median(nullif(num_civici, 0)), 0) AS civici_mediana,
           coalesce(min(nullif(num_civici, 0)), 0) AS civici_min,
           coalesce(max(num_civici), 0) AS civici_max
    FROM loaded_releases LEFT JOIN report USING (release_id)
    GROUP BY release_id
),
national_metrics AS NOT MATERIALIZED (
    SELECT release_id, metrica, valore
    FROM national UNPIVOT (valore FOR metrica IN (
        tot_comuni, tot_strade, tot_civici, tot_civici_con_coord, comuni_con_civici_georef))
),
national_diffs AS NOT MATERIALIZED (
    SELECT r.old_release, r.release_id AS new_release, n.metrica, o.valore AS vecchia,
           n.valore AS nuova, n.valore - o.valore AS delta
    FROM loaded_releases r
    JOIN national_metrics n USING (release_id)
    LEFT JOIN national_metrics o ON o.release_id = r.old_release AND o.metrica = n.metrica
),
georef_groups AS NOT MATERIALIZED (
    SELECT release_id, codice_comune, codice_istat, count(*) AS civici_georeferenziati
    FROM address_rows WHERE solid GROUP BY ALL
),
georef_codes AS NOT MATERIALIZED (
    SELECT release_id, codice_istat, count(*) AS civici_georeferenziati
    FROM address_rows WHERE solid AND codice_istat IS NOT NULL GROUP BY ALL
),
ranking AS NOT MATERIALIZED (
    SELECT release_id, denominazione_it AS comune, siglaprovincia AS provincia, codistat,
           codice_istat, civici_georeferenziati
    FROM georef_groups JOIN registry ON codice_istat = codistat
),
open_provinces AS NOT MATERIALIZED (
    SELECT codistat AS codice_istat, min(siglaprovincia) AS provincia
    FROM registry WHERE datacessazione IS NULL AND siglaprovincia IS NOT NULL GROUP BY ALL
),
archives AS NOT MATERIALIZED (
    SELECT file_name[7:14] AS release_id,
           CASE WHEN json_valid(doc_text) AND regexp_matches(doc_text, '^\s*\{')
                THEN doc_text::JSON END AS doc
    FROM stats_archives WHERE regexp_full_match(file_name, 'stats_[0-9]{8}\.json')
),
archived_metrics AS NOT MATERIALIZED (
    SELECT release_id, metrica, field::BIGINT AS valore
    FROM (SELECT release_id,
                 unnest(['tot_comuni', 'tot_strade', 'tot_civici', 'tot_civici_con_coord',
                         'comuni_con_civici_georef']) AS metrica,
                 json_extract(doc, '$.statistiche.' || metrica)::VARCHAR AS field
          FROM archives)
    WHERE regexp_full_match(field, '-?[0-9]+')
    QUALIFY count(*) OVER (PARTITION BY release_id) = 5
),
archive_fields AS NOT MATERIALIZED (
    SELECT release_id,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN release_id IN (SELECT release_id FROM archived_metrics) THEN 'ok'
                ELSE 'incomplete' END AS status,
           doc ->> '$.data_elaborazione' AS data_elaborazione,
           doc ->> '$.file_input.indirizzi' AS file_indirizzi,
           doc ->> '$.file_input.strade' AS file_strade,
           CASE WHEN regexp_full_match(COLUMNS('^tot_|georef$|_min$|_max$')::VARCHAR, '-?[0-9]+')
                THEN COLUMNS('^tot_|georef$|_min$|_max$')::BIGINT END,
           try_cast(COLUMNS('_media')::VARCHAR AS DOUBLE)
    FROM (SELECT release_id, doc,
                 doc -> '$.statistiche.tot_comuni' AS tot_comuni,
                 doc -> '$.statistiche.tot_strade' AS tot_strade,
                 doc -> '$.statistiche.tot_civici' AS tot_civici,
                 doc -> '$.statistiche.tot_civici_con_coord' AS tot_civici_con_coord,
                 doc -> '$.statistiche.comuni_con_civici_georef' AS comuni_con_civici_georef,
                 doc -> '$.statistiche.strade_per_comune.media' AS strade_media,
                 doc -> '$.statistiche.strade_per_comune.mediana' AS strade_mediana,
                 doc -> '$.statistiche.strade_per_comune.min' AS strade_min,
                 doc -> '$.statistiche.strade_per_comune.max' AS strade_max,
                 doc -> '$.statistiche.civici_per_comune.media' AS civici_media,
                 doc -> '$.statistiche.civici_per_comune.mediana' AS civici_mediana,
                 doc -> '$.statistiche.civici_per_comune.min' AS civici_min,
                 doc -> '$.statistiche.civici_per_comune.max' AS civici_max
          FROM archives)
),
archived_diffs AS NOT MATERIALIZED (
    SELECT lag(release_id) OVER w AS old_release, release_id AS new_release, metrica,
           lag(valore) OVER w AS vecchia, valore AS nuova, valore - lag(valore) OVER w AS delta
    FROM archived_metrics
    WINDOW w AS (PARTITION BY metrica ORDER BY release_id)
    QUALIFY old_release IS NOT NULL
),
dumps AS NOT MATERIALIZED (
    SELECT *, file_name[11:18] AS release_id, string_split(header_text, field_sep) AS header,
           if(file_name LIKE 'INDIR%', 'addresses', 'streets') AS kind,
           coalesce(header @> ['CODICE_COMUNE', 'CODICE_ISTAT']
                    AND (kind = 'streets' OR header @> ['COORD_X_COMUNE', 'COORD_Y_COMUNE']),
                    false) AS sound,
           count(*) FILTER (sound) OVER (PARTITION BY release_id) = 2 AS complete
    FROM dump_files
    WHERE regexp_full_match(file_name, '(INDIR|STRAD)_ITA_[0-9]{8}\.csv')
      AND try_strptime(file_name[11:18], '%Y%m%d') IS NOT NULL
),
dump_records AS NOT MATERIALIZED (
    SELECT line_ord, line_text, file_name, release_id, kind, sound, complete,
           regexp_full_match(line_text || field_sep, '(' || field || ')+')
               AND len(raw) = len(header) AND line_text <> '' AS accepted,
           CASE WHEN accepted THEN map(header, list_transform(raw, lambda f:
               nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''))) END AS record
    FROM (SELECT *, '("(?:[^"]|"")*"|[^"' || field_sep || ']*)' || field_sep AS field,
                 regexp_extract_all(line_text || field_sep, field, 1) AS raw
          FROM dump_lines JOIN dumps USING (file_name))
),
ingested AS NOT MATERIALIZED (
    SELECT * FROM dump_records WHERE complete AND accepted
)
