-- Scrape time 'YYYY-MM-DD HH:MM:SS' as a timestamp.
WITH rec AS (
    SELECT msg_id, enqueued_at, worker, value
    FROM record_queue
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
fields AS (
    SELECT msg_id, value,
           json_extract_string(value, '$."Laatste vraagprijs"') AS price_text,
           json_extract_string(value, '$."Gebruiksoppervlakten"') AS area_text,
           json_extract_string(value, '$."Aantal kamers"') AS rooms_text,
           json_extract_string(value, '$."Verkoopdatum"') AS sell_text,
           json_extract_string(value, '$."Aangeboden sinds"') AS offer_text,
           json_extract_string(value, '$."Postcode"') AS postcode_text,
           json_extract_string(value, '$."Bouwjaar"') AS building_year_text,
           json_extract_string(value, '$."scraped_at"') AS scraped_at_text,
           json_exists(value, '$."Bouwjaar"') AS has_building_year
    FROM rec
),
parts AS (
    SELECT msg_id, regexp_matches(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$') AS ok,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) AS p1,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS p2,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) AS p3,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 4) AS INTEGER) AS p4,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 5) AS INTEGER) AS p5,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 6) AS INTEGER) AS p6
    FROM fields
)
SELECT msg_id,
       CASE WHEN ok AND p1 >= 1 AND p4 < 24 AND p5 < 60 AND p6 < 60
            THEN try(make_timestamp(p1, p2, p3, p4, p5, p6)) END AS scraped_at
FROM parts
