SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM streets
