-- uses: setting_scores
SELECT pool AS race_id, k, weights, n_hidden, mae_sec, is_best FROM setting_scores WHERE trial = 'race'
