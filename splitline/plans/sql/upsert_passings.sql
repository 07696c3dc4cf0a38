-- uses: current_passings, build_athlete_tables
SELECT athlete_id, race_id, event_id, split_name, s.net_time_ms, s.time_ms, s.raw_time,
       CASE WHEN t.passing_id IS NULL THEN 'inserted'
            WHEN s.net_time_ms IS DISTINCT FROM t.net_time_ms OR s.time_ms IS DISTINCT FROM t.time_ms
                 OR s.raw_time IS DISTINCT FROM t.raw_time THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM build_athlete_tables s LEFT JOIN current_passings t USING (athlete_id, race_id, event_id, split_name)
UNION ALL
SELECT athlete_id, race_id, event_id, split_name, net_time_ms, time_ms, raw_time, 'kept'
FROM current_passings ANTI JOIN build_athlete_tables USING (athlete_id, race_id, event_id, split_name)
