-- Postcode (tokens 1 and 2) and city (token 3) of the postcode text.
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
tok AS (SELECT msg_id, regexp_extract_all(postcode_text, '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS t FROM fields WHERE postcode_text IS NOT NULL)
SELECT msg_id,
       CASE WHEN len(t) >= 3 THEN t[1] || ' ' || t[2] END AS postcode,
       CASE WHEN len(t) >= 3 THEN t[3] END AS city
FROM tok
