-- The mean errors of each setting in each pool.
-- uses: hidden_estimates
WITH scores AS (
    SELECT trial, pool, n_rows, k, weights, count(*) AS n_hidden,
           round(avg(error_scaled), 6) AS mae_scaled, round(avg(error_sec), 6) AS mae_sec
    FROM hidden_estimates
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY trial, pool ORDER BY mae_sec, k, weights <> 'uniform') = 1 AS is_best
FROM scores
