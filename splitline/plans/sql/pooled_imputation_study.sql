-- uses: setting_scores
SELECT k, weights, n_rows, n_hidden, mae_scaled, mae_sec, is_best FROM setting_scores WHERE trial = 'all'
