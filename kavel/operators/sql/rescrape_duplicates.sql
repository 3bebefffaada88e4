-- Listing ids queued more than once with their versions and prices.
WITH rec AS (
    SELECT msg_id, enqueued_at, worker, value
    FROM record_queue
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
ids AS (
    SELECT json_extract_string(value, '$.funda_id') AS funda_id, value,
           json_extract_string(value, '$."Laatste vraagprijs"') AS price_text, enqueued_at
    FROM rec
)
SELECT funda_id, count(*) AS n_messages, count(DISTINCT value) AS n_distinct_values,
       count(DISTINCT price_text) AS n_distinct_prices,
       min(enqueued_at) AS first_enqueued_at, max(enqueued_at) AS last_enqueued_at
FROM ids WHERE funda_id IS NOT NULL
GROUP BY funda_id HAVING count(*) >= 2
