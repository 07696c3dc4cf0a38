-- uses: distinct_entries, checkpoints, missing_split_runs, out_of_order_passings, odd_pace_legs
-- uses: shared_chips, gender_category_mismatches
WITH findings AS (
    SELECT athlete_id, race_id, event_id, 'missed_read' AS check_name, c.split_name AS subject
    FROM missing_split_runs
    JOIN distinct_entries USING (athlete_id, race_id, event_id)
    JOIN checkpoints head USING (event_id)
    JOIN checkpoints c USING (event_id)
    WHERE head.split_name = first_missing AND c.seq BETWEEN head.seq AND head.seq + n_splits - 1
      AND (gap_kind IN ('leading', 'inner') OR entry_status = 'finished')
    UNION SELECT athlete_id, race_id, event_id, 'out_of_order', split_name FROM out_of_order_passings
    UNION SELECT athlete_id, race_id, event_id, 'odd_pace', split_name FROM odd_pace_legs
    UNION SELECT athlete_id, race_id, event_id, 'gender_category', category FROM gender_category_mismatches
    UNION SELECT athlete_id, race_id, event_id, 'shared_chip', chip
    FROM (SELECT athlete_id, race_id, event_id, trim(unnest(chips), ' ') AS chip FROM entries)
    SEMI JOIN shared_chips USING (race_id, chip)
), settings AS (
    SELECT issue_no, unnest(['missed_read', 'out_of_order', 'odd_pace']) AS check_name, split_name
    FROM issue_times WHERE time_ms IS NOT NULL
    UNION SELECT issue_no, 'shared_chip', NULL FROM issue_events WHERE chips IS NOT NULL
    UNION SELECT issue_no, 'gender_category', NULL FROM issue_events WHERE category IS NOT NULL
    UNION SELECT issue_no, 'gender_category', NULL FROM issue_data WHERE gender IS NOT NULL
), answered AS (
    SELECT DISTINCT findings.*, issue_no, logged_at
    FROM settings JOIN issues USING (issue_no) JOIN findings USING (athlete_id, race_id, event_id, check_name)
    WHERE coalesce(split_name, subject) = subject
)
SELECT athlete_id, race_id, event_id, check_name, subject, count(issue_no) AS n_answers,
       last(issue_no ORDER BY logged_at NULLS FIRST, issue_no) AS issue_no
FROM findings LEFT JOIN answered USING (athlete_id, race_id, event_id, check_name, subject)
GROUP BY athlete_id, race_id, event_id, check_name, subject
