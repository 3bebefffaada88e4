-- Price and floor area as integers of all their ASCII digits.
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
)
SELECT msg_id,
       TRY_CAST(nullif(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS INTEGER) AS last_asking_price,
       TRY_CAST(nullif(regexp_replace(area_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS surface_area
FROM fields
