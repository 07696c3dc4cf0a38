-- uses: apply_time_corrections, distinct_entries
SELECT athlete_id, race_id, event_id, old_time_ms, time_ms,
       CASE WHEN old_time_ms > 0
            THEN rank() OVER (PARTITION BY race_id, event_id, old_time_ms > 0 ORDER BY old_time_ms)
            END::INT AS old_rank,
       CASE WHEN time_ms > 0
            THEN rank() OVER (PARTITION BY race_id, event_id, time_ms > 0 ORDER BY time_ms) END::INT AS new_rank,
       outcome <> 'kept' AS corrected
FROM apply_time_corrections JOIN distinct_entries USING (athlete_id, race_id, event_id)
WHERE split_name = 'Meta' AND coalesce(entry_status, '') NOT IN ('retired', 'not_started', 'disqualified')
QUALIFY old_rank IS DISTINCT FROM new_rank
