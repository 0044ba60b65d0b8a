-- The non-null entries of each label text; the last of a repeated key counts.
SELECT labels_json, key, value
FROM (SELECT labels_json, unnest(json_keys(labels_json)) AS key,
             unnest(json_extract_string(labels_json, '$.*')) AS value,
             generate_subscripts(json_keys(labels_json), 1) AS place
      FROM label_objects)
QUALIFY row_number() OVER (PARTITION BY labels_json, key ORDER BY place DESC) = 1
    AND value IS NOT NULL
