SELECT release_id, civici_media AS media, civici_mediana AS mediana, civici_min AS min,
       civici_max AS max
FROM national
