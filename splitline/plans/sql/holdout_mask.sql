-- uses: masked_cells
SELECT athlete_id, race_id, event_id, split_name, time_split_sec AS true_sec, n_rows
FROM masked_cells
WHERE trial = 'race' AND is_hidden
