-- uses: pooled_cells
SELECT athlete_id, race_id, event_id, split_name, time_split_sec, mean_sec, scale_sec, round(z, 6) AS z
FROM pooled_cells
WHERE pooling = 'race'
