-- uses: split_matrix, age_at_race
SELECT athlete_id, race_id, event_id, a.age_at_race,
       5 / (nullif(seg_5k, 0) / 3600) AS vel_5k_kmh,
       10 / (nullif(seg_10k, 0) / 3600) AS vel_10k_kmh,
       15 / (nullif(seg_15k, 0) / 3600) AS vel_15k_kmh,
       20 / (nullif(seg_20k, 0) / 3600) AS vel_20k_kmh,
       42.195 / (nullif(seg_meta, 0) / 3600) AS vel_meta_kmh,
       round(list_stddev_samp([vel_5k_kmh, vel_10k_kmh, vel_15k_kmh, vel_20k_kmh, vel_meta_kmh]), 6)
           AS split_consistency_std
FROM split_matrix JOIN age_at_race a USING (athlete_id, race_id, event_id)
