-- The objects in each exported issue's list of events.
-- uses: read_issue_records
WITH listed AS (
    SELECT *, record_json -> '$.data.events[*]' AS changes FROM read_issue_records
)
SELECT * FROM (SELECT * EXCLUDE (changes), unnest(changes) AS e, unnest(range(len(changes)))::INT AS event_pos
       FROM listed)
WHERE json_type(e) = 'OBJECT'
