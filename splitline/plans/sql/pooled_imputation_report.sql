-- uses: hidden_estimates, setting_scores
WITH cells AS (
    SELECT 'fixed' AS study, * FROM hidden_estimates
    WHERE trial = 'all' AND k = 5 AND weights = 'distance' AND n_rows >= 20
    UNION ALL
    SELECT 'tuned', * FROM hidden_estimates
    SEMI JOIN (FROM setting_scores WHERE trial = 'all' AND is_best) USING (trial, k, weights)
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY study, split_name
                              ORDER BY round(error_sec, 6) DESC, athlete_id, race_id, event_id)::INT AS by_error,
           row_number() OVER (PARTITION BY study, split_name
                              ORDER BY md5(concat_ws('|', '42|sample', athlete_id, race_id, event_id)))::INT AS by_draw
    FROM cells
)
SELECT study, athlete_id, race_id, event_id, split_name, k, weights,
       round(true_sec, 6) AS true_sec, round(imputed_sec, 6) AS imputed_sec,
       round(error_sec, 6) AS abs_error_sec, round(error_scaled, 6) AS abs_error_scaled,
       round(avg(error_sec) OVER (PARTITION BY study, split_name), 6) AS split_mae_sec,
       round(avg(error_sec) OVER (PARTITION BY study), 6) AS mae_sec,
       if(by_error <= 5, by_error, NULL) AS error_rank, if(by_draw <= 5, by_draw, NULL) AS example_no
FROM numbered
