-- Whether a decodable record has id, url, scrape time and postcode text.
WITH rec AS (
    SELECT msg_id, enqueued_at, worker, value
    FROM record_queue
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT msg_id,
       json_extract_string(value, '$.funda_id') IS NOT NULL
       AND json_extract_string(value, '$.url') IS NOT NULL
       AND json_extract_string(value, '$.scraped_at') IS NOT NULL
       AND json_extract_string(value, '$.Postcode') IS NOT NULL AS passed
FROM rec
