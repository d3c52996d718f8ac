SELECT * FROM national_metrics
