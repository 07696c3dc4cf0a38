-- uses: distinct_entries, missing_split_runs
WITH counted AS (
    SELECT athlete_id, race_id, event_id,
           splits_missing AS stored_missing, max_consecutive_splits_missing AS stored_longest_run,
           coalesce(sum(n_splits), 0)::INT AS n_missing, coalesce(max(n_splits), 0) AS longest_run
    FROM distinct_entries LEFT JOIN missing_split_runs USING (athlete_id, race_id, event_id)
    GROUP BY ALL
)
SELECT * FROM counted
WHERE stored_missing IS DISTINCT FROM n_missing OR stored_longest_run IS DISTINCT FROM longest_run
