-- uses: distinct_entries, current_passings
SELECT athlete_id, race_id, event_id, category, time_ms, net_time_ms,
       rank() OVER (PARTITION BY race_id, event_id ORDER BY time_ms)::INT AS overall_rank,
       CASE WHEN category IS NOT NULL
            THEN rank() OVER (PARTITION BY race_id, event_id, category ORDER BY time_ms) END::INT AS category_rank,
       CASE WHEN net_time_ms > 0
            THEN rank() OVER (PARTITION BY race_id, event_id, net_time_ms > 0 ORDER BY net_time_ms)
            END::INT AS net_rank,
       time_ms - min(time_ms) OVER (PARTITION BY race_id, event_id) AS gap_ms
FROM distinct_entries JOIN current_passings USING (athlete_id, race_id, event_id)
WHERE split_name = 'Meta' AND time_ms > 0
  AND coalesce(entry_status, '') NOT IN ('retired', 'not_started', 'disqualified')
