-- Seconds from a link's first arrival to the first fetch of its page after it.
WITH links AS (
    SELECT enqueued_at, value,
           CASE WHEN json_type(value, '$.url') = 'VARCHAR' THEN json_extract_string(value, '$.url') END AS url
    FROM link_queue
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
firsts AS (SELECT url, min(enqueued_at) AS first_enqueued_at FROM links WHERE url IS NOT NULL GROUP BY url),
fetched AS (
    SELECT f.url, f.first_enqueued_at, min(c.fetched_at) AS first_fetched_at
    FROM firsts f JOIN captures c
      ON c.kind = 'detail' AND c.url = 'https://www.woonsite.example' || f.url AND c.fetched_at >= f.first_enqueued_at
    GROUP BY f.url, f.first_enqueued_at
)
SELECT url, first_enqueued_at, first_fetched_at,
       (epoch_us(first_fetched_at) - epoch_us(first_enqueued_at)) / 1e6 AS lag_seconds
FROM fetched
