-- The matrix cells, z-scored under each way of pooling: by race, by race for half marathons alone, and all together.
-- uses: cohort_segments
WITH cells AS (
    SELECT * FROM cohort_segments WHERE split_name IN ('5K', '10K', '15K', '20K', 'Meta')
), pooled AS (
    SELECT 'race' AS pooling, race_id AS pool, * FROM cells
    UNION ALL SELECT 'half', race_id, * FROM cells WHERE event_std = 'media'
    UNION ALL SELECT 'all', 'all', * FROM cells
), measured AS (
    SELECT *,
           avg(time_split_sec) OVER same_column AS mean_sec,
           CASE WHEN min(time_split_sec) OVER same_column = max(time_split_sec) OVER same_column THEN 1
                ELSE stddev_pop(time_split_sec) OVER same_column END AS scale_sec
    FROM pooled
    WINDOW same_column AS (PARTITION BY pooling, pool, split_name)
)
SELECT *, (time_split_sec - mean_sec) / scale_sec AS z FROM measured
