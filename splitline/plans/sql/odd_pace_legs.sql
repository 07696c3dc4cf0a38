-- uses: leg_speeds
WITH against_field AS (
    SELECT athlete_id, race_id, event_id, split_name, leg_sec,
           median(leg_sec) OVER (PARTITION BY race_id, event_id, split_name) AS field_sec
    FROM leg_speeds
), scored AS (
    SELECT *, round(leg_sec / field_sec / median(leg_sec / field_sec) OVER own_legs, 6) AS pace_score
    FROM against_field
    WINDOW own_legs AS (PARTITION BY athlete_id, race_id, event_id)
    QUALIFY count(*) OVER own_legs >= 3
)
SELECT *, CASE WHEN pace_score < 0.7 THEN 'fast' ELSE 'slow' END AS flag
FROM scored
WHERE pace_score < 0.7 OR pace_score > 1.5
