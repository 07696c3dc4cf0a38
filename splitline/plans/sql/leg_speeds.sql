-- uses: entry_legs
SELECT athlete_id, race_id, event_id, split_name, from_split, leg_m, leg_sec, 3.6 * leg_m / leg_sec AS speed_kmh,
       round(stddev_samp(3.6 * leg_m / leg_sec) OVER (PARTITION BY athlete_id, race_id, event_id), 6) AS speed_std
FROM entry_legs
WHERE leg_sec IS NOT NULL
