-- uses: cohort_segments
SELECT race_id, split_name, count(*) AS n_entries, avg(time_split_sec) AS mean_sec
FROM cohort_segments
WHERE event_std = 'media'
GROUP BY ALL
