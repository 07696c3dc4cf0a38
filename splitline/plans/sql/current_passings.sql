-- The reading with the highest record number per entry and split.
SELECT * FROM passings
QUALIFY row_number() OVER (PARTITION BY athlete_id, race_id, event_id, split_name ORDER BY passing_id DESC) = 1
