-- The estimate of every hidden cell that has a donor, under each of the ten settings.
-- uses: masked_cells, ranked_donors
WITH means AS (
    SELECT trial, athlete_id, race_id, event_id, split_name, k, count(*)::INT AS n_donors,
           avg(donor_sec) AS plain,
           coalesce(avg(donor_sec) FILTER (round(distance, 9) = 0),
                    sum(donor_sec / nullif(distance, 0)) / sum(1 / nullif(distance, 0))) AS weighted
    FROM ranked_donors JOIN (VALUES (3), (5), (7), (10), (15)) counts (k) ON donor_rank <= k
    GROUP BY ALL
), estimates AS (
    SELECT *, unnest(['uniform', 'distance']) AS weights, unnest([plain, weighted]) AS imputed_sec FROM means
)
SELECT trial, pool, n_rows, athlete_id, race_id, event_id, split_name, k, weights, n_donors,
       time_split_sec AS true_sec, imputed_sec,
       abs(imputed_sec - time_split_sec) AS error_sec,
       abs(imputed_sec - time_split_sec) / scale_sec AS error_scaled
FROM estimates JOIN masked_cells USING (trial, athlete_id, race_id, event_id, split_name)
