-- The report base restricted to the city 'den', compared without case.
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
)
SELECT * FROM periods WHERE lower(city) = 'den'
