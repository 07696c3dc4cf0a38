-- uses: hidden_estimates, setting_scores
WITH report_lines AS (
    SELECT pool AS race_id, n_rows, k, weights, unnest(['5K', '10K', '15K', '20K', 'Meta', 'all']) AS split_name
    FROM setting_scores
    WHERE trial = 'half' AND is_best
), errors AS (
    SELECT race_id, k, weights, unnest([split_name, 'all']) AS split_name, error_sec
    FROM hidden_estimates
    WHERE trial = 'half'
)
SELECT race_id, split_name, n_rows, k AS best_k, weights AS best_weights,
       count(error_sec) AS n_hidden, round(avg(error_sec), 6) AS mae_sec
FROM report_lines LEFT JOIN errors USING (race_id, split_name, k, weights)
GROUP BY ALL
