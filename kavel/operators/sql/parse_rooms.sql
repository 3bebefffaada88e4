-- Total rooms and bedrooms from the Dutch rooms text.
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
       TRY_CAST(nullif(regexp_extract(rooms_text, '([0-9]+)[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+kamer', 1), '') AS INTEGER) AS total_rooms,
       TRY_CAST(nullif(regexp_extract(rooms_text, '\(([0-9]+)[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+slaapkamers?\)', 1), '') AS INTEGER) AS bedrooms
FROM fields
