SELECT * FROM ranking
