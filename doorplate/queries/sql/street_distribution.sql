SELECT release_id, strade_media AS media, strade_mediana AS mediana, strade_min AS min,
       strade_max AS max
FROM national
