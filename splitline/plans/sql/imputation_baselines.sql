-- uses: masked_cells, holdout_imputations
WITH cells AS (
    SELECT * FROM masked_cells WHERE trial = 'race'
), column_means AS (
    SELECT race_id, split_name, avg(time_split_sec) AS race_mean FROM cells WHERE NOT is_hidden GROUP BY ALL
), row_means AS (
    SELECT athlete_id, race_id, event_id, avg(z) AS own_z FROM cells WHERE NOT is_hidden GROUP BY ALL
), estimates AS (
    SELECT split_name, unnest(['knn', 'race_mean', 'own_pace']) AS method,
           unnest([imputed_sec, race_mean, own_z * scale_sec + mean_sec]) - true_sec AS miss
    FROM holdout_imputations
    JOIN cells USING (athlete_id, race_id, event_id, split_name)
    JOIN column_means USING (race_id, split_name)
    JOIN row_means USING (athlete_id, race_id, event_id)
    WHERE imputed_sec IS NOT NULL
)
SELECT method, split_name, count(*) AS n_hidden, round(avg(abs(miss)), 6) AS mae_sec,
       round(median(abs(miss)), 6) AS median_error_sec, round(avg(miss), 6) AS bias_sec
FROM (SELECT method, miss, unnest([split_name, 'all']) AS split_name FROM estimates)
GROUP BY ALL
