-- uses: hidden_estimates, setting_scores
SELECT race_id, split_name,
       row_number() OVER (PARTITION BY race_id, split_name
                          ORDER BY round(error_sec, 6) DESC, athlete_id, event_id)::INT AS error_rank,
       athlete_id, event_id, k, weights,
       round(true_sec, 6) AS true_sec, round(imputed_sec, 6) AS imputed_sec, round(error_sec, 6) AS abs_error_sec
FROM hidden_estimates JOIN setting_scores USING (trial, pool, k, weights)
WHERE trial = 'race' AND is_best
QUALIFY error_rank <= 5
