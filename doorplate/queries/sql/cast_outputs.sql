SELECT * FROM national
