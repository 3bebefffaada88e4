-- Every capture with a flag for pages extraction can use.
SELECT capture_id, url, kind, area, worker, status, fetched_at, html,
       coalesce(html IS NOT NULL AND kind IN ('search', 'detail'), false) AS ok
FROM captures
