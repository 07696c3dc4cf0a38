-- Without a minimum, a race hides what it would with one, or nothing if 5% of its rows are less than one.
-- uses: masked_cells, hidden_estimates
WITH report_lines AS (
    SELECT race_id, n_rows, unnest(['5K', '10K', '15K', '20K', 'Meta', 'all']) AS split_name
    FROM (SELECT DISTINCT race_id, n_rows FROM masked_cells WHERE trial = 'race')
), errors AS (
    SELECT race_id, unnest([split_name, 'all']) AS split_name, error_sec, error_scaled
    FROM hidden_estimates
    WHERE trial = 'race' AND k = 5 AND weights = 'distance' AND floor(0.05::DOUBLE * n_rows) >= 1
)
SELECT race_id, split_name, n_rows, count(error_sec) AS n_hidden,
       round(avg(error_scaled), 6) AS mae_scaled, round(avg(error_sec), 6) AS mae_sec
FROM report_lines LEFT JOIN errors USING (race_id, split_name)
GROUP BY ALL
