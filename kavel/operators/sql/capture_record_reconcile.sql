-- Detail captures and decodable records per url.
WITH rec AS (
    SELECT msg_id, enqueued_at, worker, value
    FROM record_queue
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
urls AS (
    SELECT url, 1 AS c, 0 AS r FROM captures WHERE kind = 'detail'
    UNION ALL
    SELECT json_extract_string(value, '$.url') AS url, 0 AS c, 1 AS r FROM rec
)
SELECT url, CAST(sum(c) AS BIGINT) AS n_captures, CAST(sum(r) AS BIGINT) AS n_records
FROM urls WHERE url IS NOT NULL GROUP BY url
