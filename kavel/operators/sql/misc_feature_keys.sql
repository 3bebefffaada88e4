-- Leftover page labels of the stored listings: rows, null values, distinct values.
WITH entries AS (
    SELECT e.key, CASE WHEN e.type = 'NULL' THEN NULL
                       WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$')
                       ELSE CAST(e.value AS VARCHAR) END AS value
    FROM listings, json_each(listings.misc_data) AS e
    WHERE json_valid(listings.misc_data) AND json_type(listings.misc_data) = 'OBJECT'
)
SELECT key, count(*) AS n_listings, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(DISTINCT value) AS n_distinct_values
FROM entries GROUP BY key
