-- uses: holdout_imputations, entry_groups
SELECT gender, age_decade, split_name, count(*) AS n_hidden,
       avg(abs_error_sec) AS mae_sec, max(abs_error_sec) AS max_error_sec
FROM holdout_imputations JOIN entry_groups USING (athlete_id, race_id, event_id)
WHERE imputed_sec IS NOT NULL
GROUP BY ALL
