SELECT release_id, count(*) AS address_rows FROM addresses GROUP BY ALL
