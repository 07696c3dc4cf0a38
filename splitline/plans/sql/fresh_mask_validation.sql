-- uses: setting_scores
SELECT pool AS race_id, k AS best_k, weights AS best_weights, tuning.n_hidden,
       tuning.mae_sec AS tuning_mae_sec, fresh.mae_sec AS fresh_mae_sec
FROM setting_scores tuning JOIN setting_scores fresh USING (pool, k, weights)
WHERE tuning.trial = 'race' AND tuning.is_best AND fresh.trial = 'fresh'
