-- Each course's checkpoints, numbered from 1.
SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY distance_m, split_name) AS seq,
       count(*) OVER (PARTITION BY event_id) AS n_checkpoints
FROM course_splits
