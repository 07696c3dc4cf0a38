-- uses: reconstruct_missing_passings, winning_corrections, current_passings
SELECT athlete_id, race_id, event_id, split_name, issue_no, method,
       net_time_sec + delay_ms / 1000 AS estimate_sec, time_ms / 1000 AS manual_sec,
       round(estimate_sec - manual_sec, 6) AS diff_sec
FROM reconstruct_missing_passings
JOIN winning_corrections USING (athlete_id, race_id, event_id, split_name)
JOIN (SELECT athlete_id, race_id, event_id, split_name AS from_split, time_ms - net_time_ms AS delay_ms
      FROM current_passings) USING (athlete_id, race_id, event_id, from_split)
WHERE delay_ms IS NOT NULL
