SELECT * FROM ranking ORDER BY release_id, civici_georeferenziati DESC
