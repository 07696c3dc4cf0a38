-- uses: holdout_mask, setting_scores
SELECT race_id, n_rows, n_hidden, mae_scaled, mae_sec
FROM (SELECT race_id, n_rows, count(*) AS n_hidden FROM holdout_mask GROUP BY ALL)
LEFT JOIN (SELECT pool AS race_id, mae_scaled, mae_sec FROM setting_scores
           WHERE trial = 'race' AND k = 5 AND weights = 'distance') USING (race_id)
