-- How often each page label is present and filled in the decodable records.
WITH rec AS (
    SELECT msg_id, enqueued_at, worker, value
    FROM record_queue
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
entries AS (SELECT e.key, e.type FROM rec, json_each(rec.value) AS e)
SELECT key, count(*) AS n_present, count(*) FILTER (WHERE type <> 'NULL') AS n_non_null,
       count(*) / (SELECT count(*) FROM rec) AS share_present
FROM entries GROUP BY key
