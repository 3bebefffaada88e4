-- Responses 200, 403 and 429 per worker.
SELECT worker, status AS code, count(*) AS n
FROM captures WHERE status IN (200, 403, 429) GROUP BY worker, status
