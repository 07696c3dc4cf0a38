-- The objects in the exports' arrays, and in the inner arrays of issue exports.
-- uses: export_files
WITH outer_items AS (
    SELECT * EXCLUDE (items), unnest(items -> '$[*]') AS item, unnest(range(json_array_length(items)::INT))::INT AS pos
    FROM export_files
), grouped AS (
    SELECT * EXCLUDE (item),
           CASE WHEN kind = 'issues' AND json_type(item) = 'ARRAY' THEN item -> '$[*]' ELSE [item] END AS members
    FROM outer_items
), inner_items AS (
    SELECT * EXCLUDE (members), unnest(members) AS doc, unnest(range(len(members)))::INT AS inner_pos FROM grouped
)
SELECT * FROM inner_items WHERE json_type(doc) = 'OBJECT'
