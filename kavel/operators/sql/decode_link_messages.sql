-- Link messages with their string members and a validity flag.
WITH parsed AS (
    SELECT enqueued_at, value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
    FROM link_queue
)
SELECT enqueued_at, value,
       CASE WHEN is_object AND json_type(value, '$.sender') = 'VARCHAR' THEN json_extract_string(value, '$.sender') END AS sender,
       CASE WHEN is_object AND json_type(value, '$.url') = 'VARCHAR' THEN json_extract_string(value, '$.url') END AS url,
       CASE WHEN is_object AND json_type(value, '$.area') = 'VARCHAR' THEN json_extract_string(value, '$.area') END AS area,
       coalesce(is_object AND json_type(value, '$.url') = 'VARCHAR', false) AS valid
FROM parsed
