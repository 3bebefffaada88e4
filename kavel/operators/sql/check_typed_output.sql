-- Output check of messages that passed the input check and every parser.
WITH decoded AS (
    SELECT msg_id, enqueued_at, worker, value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
    FROM record_queue
),
fields AS (
    SELECT msg_id, enqueued_at, worker, value, ok, jv,
           json_extract_string(jv, '$."funda_id"') AS funda_id, json_extract_string(jv, '$."url"') AS url, json_extract_string(jv, '$."scraped_at"') AS scraped_at_text,
           json_extract_string(jv, '$."Titel"') AS title, json_extract_string(jv, '$."Laatste vraagprijs"') AS price_text,
           json_extract_string(jv, '$."Gebruiksoppervlakten"') AS area_text, json_extract_string(jv, '$."Aantal kamers"') AS rooms_text,
           json_exists(jv, '$."Aantal kamers"') AS has_rooms,
           CASE WHEN json_exists(jv, '$."Soort woonhuis"') THEN json_extract_string(jv, '$."Soort woonhuis"') ELSE json_extract_string(jv, '$."Soort appartement"') END AS listing_type,
           json_extract_string(jv, '$."Verkoopdatum"') AS sell_text, json_extract_string(jv, '$."Aangeboden sinds"') AS offer_text,
           json_extract_string(jv, '$."Buurt"') AS neighborhood, json_extract_string(jv, '$."Energielabel"') AS energy_label,
           json_extract_string(jv, '$."Bouwjaar"') AS building_year_text, json_exists(jv, '$."Bouwjaar"') AS has_building_year,
           json_extract_string(jv, '$."Postcode"') AS postcode_text
    FROM (SELECT *, CASE WHEN ok THEN value END AS jv FROM decoded) AS guarded WHERE ok
),
parsed AS (
    SELECT *,
           TRY_CAST(nullif(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS INTEGER) AS last_asking_price,
           TRY_CAST(nullif(regexp_replace(area_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS surface_area,
           TRY_CAST(nullif(regexp_extract(rooms_text, '([0-9]+)[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+kamer', 1), '') AS INTEGER) AS total_rooms,
           TRY_CAST(nullif(regexp_extract(rooms_text, '\(([0-9]+)[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+slaapkamers?\)', 1), '') AS INTEGER) AS bedrooms,
           CASE WHEN len(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) = 3 AND regexp_matches(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1], '^[0-9]+$') AND regexp_matches(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3], '^[0-9]+$') AND list_position(['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus', 'september', 'oktober', 'november', 'december'], regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[2]) > 0 AND TRY_CAST(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3] AS INTEGER) BETWEEN 1 AND 9999 THEN try(make_date(TRY_CAST(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3] AS INTEGER), list_position(['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus', 'september', 'oktober', 'november', 'december'], regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[2]), TRY_CAST(regexp_extract_all(lower(sell_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1] AS INTEGER))) END AS sell_date,
           CASE WHEN len(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) = 3 AND regexp_matches(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1], '^[0-9]+$') AND regexp_matches(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3], '^[0-9]+$') AND list_position(['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus', 'september', 'oktober', 'november', 'december'], regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[2]) > 0 AND TRY_CAST(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3] AS INTEGER) BETWEEN 1 AND 9999 THEN try(make_date(TRY_CAST(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[3] AS INTEGER), list_position(['januari', 'februari', 'maart', 'april', 'mei', 'juni', 'juli', 'augustus', 'september', 'oktober', 'november', 'december'], regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[2]), TRY_CAST(regexp_extract_all(lower(offer_text), '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1] AS INTEGER))) END AS offer_since,
           regexp_extract_all(postcode_text, '[^\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS pc_tokens,
           TRY_CAST(nullif(regexp_extract(building_year_text, '^[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9]+)[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1), '') AS INTEGER) AS by_year,
           regexp_matches(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$') AS stamp_ok,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) AS s1,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS s2,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) AS s3,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 4) AS INTEGER) AS s4,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 5) AS INTEGER) AS s5,
           TRY_CAST(regexp_extract(scraped_at_text, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 6) AS INTEGER) AS s6
    FROM fields
),
typed AS (
    SELECT msg_id, enqueued_at, worker, value, jv, funda_id, title, last_asking_price, surface_area, bedrooms,
           total_rooms, listing_type, sell_date, offer_since,
           CAST(sell_date - offer_since AS INTEGER) AS sell_duration,
           CASE WHEN len(pc_tokens) >= 3 THEN pc_tokens[3] END AS city,
           CASE WHEN len(pc_tokens) >= 3 THEN pc_tokens[1] || ' ' || pc_tokens[2] END AS postcode,
           neighborhood, energy_label,
           CASE WHEN by_year BETWEEN 1 AND 9999 THEN make_date(by_year, 1, 1) END AS building_year,
           CASE WHEN stamp_ok AND s1 >= 1 AND s4 < 24 AND s5 < 60 AND s6 < 60
                THEN try(make_timestamp(s1, s2, s3, s4, s5, s6)) END AS scraped_at,
           url,
           has_rooms, rooms_text, sell_text, offer_text, has_building_year, building_year_text,
           postcode_text, scraped_at_text
    FROM parsed
),
staged AS (
    SELECT *,
           CASE WHEN funda_id IS NULL THEN 'funda_id' WHEN url IS NULL THEN 'url'
                WHEN scraped_at_text IS NULL THEN 'scraped_at' WHEN postcode_text IS NULL THEN 'Postcode' END AS input_missing,
           CASE WHEN has_rooms AND rooms_text IS NULL THEN 'rooms key null'
                WHEN postcode IS NULL THEN 'fewer than three postcode tokens'
                WHEN last_asking_price IS NULL THEN 'price null, digitless or too large'
                WHEN surface_area IS NULL THEN 'surface area null or digitless'
                WHEN sell_text IS NOT NULL AND sell_date IS NULL THEN 'sale date does not parse'
                WHEN offer_text IS NOT NULL AND offer_since IS NULL THEN 'offer date does not parse'
                WHEN has_building_year AND building_year_text IS NULL THEN 'building year key null'
                WHEN scraped_at IS NULL THEN 'scraped_at does not parse' END AS transform_reason,
           CASE WHEN funda_id IS NULL THEN 'funda_id' WHEN title IS NULL THEN 'title'
                WHEN last_asking_price IS NULL THEN 'last_asking_price' WHEN surface_area IS NULL THEN 'surface_area'
                WHEN total_rooms IS NULL THEN 'total_rooms' WHEN listing_type IS NULL THEN 'listing_type'
                WHEN sell_date IS NULL THEN 'sell_date' WHEN offer_since IS NULL THEN 'offer_since'
                WHEN sell_date IS NULL OR offer_since IS NULL THEN 'sell_duration'
                WHEN city IS NULL THEN 'city' WHEN postcode IS NULL THEN 'postcode'
                WHEN neighborhood IS NULL THEN 'neighborhood' WHEN energy_label IS NULL THEN 'energy_label'
                WHEN scraped_at IS NULL THEN 'scraped_at' WHEN url IS NULL THEN 'url' END AS first_failure
    FROM typed
),
outcome AS (
    SELECT d.msg_id, d.value, d.enqueued_at, s.scraped_at,
           CASE WHEN NOT d.ok THEN 'decode' WHEN s.input_missing IS NOT NULL THEN 'input'
                WHEN s.transform_reason IS NOT NULL THEN 'transform'
                WHEN s.first_failure IS NOT NULL THEN 'output' END AS stage,
           CASE WHEN NOT d.ok THEN 'value is not a JSON object'
                WHEN s.input_missing IS NOT NULL THEN 'missing ' || s.input_missing
                WHEN s.transform_reason IS NOT NULL THEN s.transform_reason
                WHEN s.first_failure IS NOT NULL THEN 'missing ' || s.first_failure END AS reason
    FROM decoded d LEFT JOIN staged s USING (msg_id)
)
SELECT msg_id, first_failure IS NULL AS passed, first_failure
FROM staged WHERE input_missing IS NULL AND transform_reason IS NULL
