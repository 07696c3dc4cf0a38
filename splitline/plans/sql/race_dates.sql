-- Each race's earliest clock reading.
SELECT race_id, min(raw_time) AS race_date FROM passings GROUP BY ALL
