-- Count and share of each simplified property type within its city.
WITH base AS (
    SELECT funda_id, last_asking_price, surface_area, bedrooms, listing_type, sell_date,
           neighborhood, offer_since, sell_duration, city, energy_label
    FROM listings
    WHERE last_asking_price IS NOT NULL AND surface_area IS NOT NULL
      AND sell_duration IS NOT NULL AND sell_date IS NOT NULL AND offer_since IS NOT NULL
      AND city IS NOT NULL AND energy_label IS NOT NULL
      AND city IN ('Amsterdam', 'Rotterdam', 'Den', 'Groningen', 'Tilburg', 'Eindhoven', 'Utrecht')
),
periods AS (
    SELECT *,
           sell_duration * 86400.0 AS sell_duration_seconds,
           CAST(sell_duration AS DOUBLE) AS sell_duration_days,
           CAST(date_trunc('month', sell_date) AS DATE) AS sell_month
    FROM base
),
typed AS (SELECT city, regexp_replace(regexp_replace(listing_type, '(?s)[(,].*$', ''), '^[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{00A0}\x{0085}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS listing_type_clean FROM periods WHERE listing_type IS NOT NULL),
counts AS (SELECT city, listing_type_clean, count(*) AS n FROM typed GROUP BY city, listing_type_clean)
SELECT city, listing_type_clean, n, n / sum(n) OVER (PARTITION BY city) AS share FROM counts
