-- Queued links never fetched and not stored, with message count and first arrival.
WITH links AS (
    SELECT enqueued_at, value,
           CASE WHEN json_type(value, '$.url') = 'VARCHAR' THEN json_extract_string(value, '$.url') END AS url
    FROM link_queue
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT url, count(*) AS n_messages, min(enqueued_at) AS first_enqueued_at
FROM links
WHERE url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM captures c WHERE c.kind = 'detail' AND c.url = 'https://www.woonsite.example' || links.url)
  AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.url = 'https://www.woonsite.example' || links.url)
GROUP BY url
