-- uses: leg_speeds, entry_groups
SELECT event_id, split_name, gender, age_decade, count(*) AS n_legs, count(DISTINCT athlete_id) AS n_athletes,
       avg(speed_kmh) AS mean_kmh, median(speed_kmh) AS median_kmh
FROM leg_speeds JOIN entry_groups USING (athlete_id, race_id, event_id)
GROUP BY ALL
