WITH differences (left_column, right_column, difference) AS (
    SELECT 'net_time_ms', 'time_ms', net_time_ms - time_ms FROM passings
    UNION ALL SELECT 'original_time_ms', 'raw_times_official_ms', original_time_ms - raw_times_official_ms FROM passings
    UNION ALL SELECT 'original_time_ms', 'raw_times_real_ms', original_time_ms - raw_times_real_ms FROM passings
    UNION ALL SELECT 'raw_backup_offset_ms', 'offset_ms', raw_backup_offset_ms - offset_ms FROM passings
    UNION ALL SELECT 'raw_times_official_ms', 'raw_times_real_ms', raw_times_official_ms - raw_times_real_ms
    FROM passings
    UNION ALL SELECT 'raw_times_raw_time', 'raw_raw_time',
                     (epoch_us(raw_times_raw_time) - epoch_us(raw_raw_time)) / 1e6 FROM passings
    UNION ALL SELECT 'raw_time', 'raw_raw_time', (epoch_us(raw_time) - epoch_us(raw_raw_time)) / 1e6 FROM passings
    UNION ALL SELECT 'raw_original_time', 'raw_times_raw_time',
                     (epoch_us(raw_original_time) - epoch_us(raw_times_raw_time)) / 1e6 FROM passings
)
SELECT left_column, right_column, count(difference) AS n_compared, count(*) FILTER (difference <> 0) AS n_different,
       n_different = 0 AS exact_match, avg(abs(difference)) AS mean_abs_diff
FROM differences
GROUP BY left_column, right_column
