-- uses: cohort_segments
SELECT athlete_id, race_id, event_id, event_std,
       max(time_split_sec) FILTER (split_name = '5K') AS seg_5k,
       max(time_split_sec) FILTER (split_name = '10K') AS seg_10k,
       max(time_split_sec) FILTER (split_name = '15K') AS seg_15k,
       max(time_split_sec) FILTER (split_name = '20K') AS seg_20k,
       max(time_split_sec) FILTER (split_name = 'Meta') AS seg_meta
FROM cohort_segments
GROUP BY ALL
