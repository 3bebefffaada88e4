-- Sale and offer dates from Dutch day-month-year texts.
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
       CASE WHEN len(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) = 3
                 AND regexp_matches(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1], '^[0-9]+$')
                 AND regexp_matches(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3], '^[0-9]+$')
                 AND list_position(['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus', 'september', 'oktober', 'november', 'december'], regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[2]) > 0
                 AND TRY_CAST(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3] AS INTEGER) BETWEEN 1 AND 9999
            THEN try(make_date(TRY_CAST(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3] AS INTEGER), list_position(['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus', 'september', 'oktober', 'november', 'december'], regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[2]), TRY_CAST(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1] AS INTEGER)))
       END AS sell_date,
       CASE WHEN len(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) = 3
                 AND regexp_matches(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1], '^[0-9]+$')
                 AND regexp_matches(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3], '^[0-9]+$')
                 AND list_position(['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus', 'september', 'oktober', 'november', 'december'], regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[2]) > 0
                 AND TRY_CAST(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3] AS INTEGER) BETWEEN 1 AND 9999
            THEN try(make_date(TRY_CAST(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3] AS INTEGER), list_position(['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus', 'september', 'oktober', 'november', 'december'], regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[2]), TRY_CAST(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1] AS INTEGER)))
       END AS offer_since
FROM fields
