-- uses: holdout_mask, hidden_estimates
SELECT athlete_id, race_id, event_id, split_name, coalesce(n_donors, 0) AS n_donors,
       round(m.true_sec, 6) AS true_sec, round(imputed_sec, 6) AS imputed_sec,
       round(error_sec, 6) AS abs_error_sec, round(error_scaled, 6) AS abs_error_scaled
FROM holdout_mask m
LEFT JOIN (SELECT * FROM hidden_estimates WHERE trial = 'race' AND k = 5 AND weights = 'distance')
    USING (athlete_id, race_id, event_id, split_name)
