-- Listing id, url and scrape time text of every detail capture.
SELECT capture_id,
       CASE WHEN len(string_split(url, '/')) >= 2 THEN string_split(url, '/')[-2] END AS funda_id,
       url,
       strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS scraped_at
FROM captures WHERE kind = 'detail'
