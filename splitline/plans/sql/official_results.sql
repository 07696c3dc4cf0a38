-- uses: distinct_entries, current_passings, winning_corrections, apply_csv_corrections
WITH parsed AS (
    SELECT DISTINCT issue_no, athlete_id, race_id, logged_at, event_id, try_cast(event_id AS JSON) AS event FROM issues
), named AS (
    SELECT * EXCLUDE (event_id),
           [item ->> '$' FOR item IN CASE json_type(event) WHEN 'ARRAY' THEN event -> '$[*]'
                                                           WHEN 'OBJECT' THEN [json_extract(event, '$.name')]
                                                           ELSE [to_json(event_id)] END
            IF json_type(item) = 'VARCHAR'] AS names
    FROM parsed
), edits AS (
    SELECT athlete_id, race_id, event_id,
           last(v.category ORDER BY logged_at NULLS FIRST, issue_no, event_pos)
               FILTER (v.category NOT NULL) AS category,
           last(v.team ORDER BY logged_at NULLS FIRST, issue_no, event_pos) FILTER (v.team NOT NULL) AS team,
           last(v.entry_status ORDER BY logged_at NULLS FIRST, issue_no, event_pos)
               FILTER (v.entry_status NOT NULL) AS entry_status
    FROM issue_events v JOIN named USING (issue_no) JOIN distinct_entries USING (athlete_id, race_id)
    WHERE len(names) = 0 OR list_has_any(names, [event_id, 'general', 'General Ranking'])
    GROUP BY ALL
), times AS (
    SELECT athlete_id, race_id, event_id, arg_min(time_ms, source) AS time_ms,
           ['issue', 'csv', 'chip'][min(source)] AS time_source
    FROM (
        SELECT athlete_id, race_id, event_id, split_name, time_ms, 1 AS source FROM winning_corrections
        UNION ALL SELECT athlete_id, race_id, event_id, split_name, new_time_ms, 2 FROM apply_csv_corrections
        UNION ALL SELECT athlete_id, race_id, event_id, split_name, time_ms, 3 FROM current_passings
    )
    WHERE split_name = 'Meta' AND time_ms IS NOT NULL
    GROUP BY ALL
), decided AS (
    SELECT athlete_id, race_id, event_id, coalesce(edits.category, e.category) AS category,
           coalesce(edits.entry_status, e.entry_status) AS status, coalesce(edits.team, e.team) AS team,
           time_ms, time_source,
           if(time_ms > 0 AND coalesce(status, '') NOT IN ('retired', 'not_started', 'disqualified'),
              time_ms, NULL) AS finish_ms
    FROM distinct_entries e
    LEFT JOIN edits USING (athlete_id, race_id, event_id)
    LEFT JOIN times USING (athlete_id, race_id, event_id)
)
SELECT athlete_id, race_id, event_id, category, status AS entry_status, team, time_ms, time_source,
       CASE WHEN finish_ms IS NOT NULL
            THEN rank() OVER (PARTITION BY race_id, event_id ORDER BY finish_ms) END::INT AS overall_rank,
       CASE WHEN finish_ms IS NOT NULL AND category IS NOT NULL
            THEN rank() OVER (PARTITION BY race_id, event_id, category ORDER BY finish_ms) END::INT AS category_rank,
       finish_ms - min(finish_ms) OVER (PARTITION BY race_id, event_id) AS gap_ms
FROM decided
