-- Listings per energy label and city over the eleven ordered labels, zero cells included.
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
cities AS (SELECT DISTINCT city FROM periods)
SELECT labels.energy_label, labels.label_rank, cities.city, count(periods.funda_id) AS n
FROM (VALUES ('a++++', 1), ('a+++', 2), ('a++', 3), ('a+', 4), ('a', 5), ('b', 6), ('c', 7), ('d', 8), ('e', 9), ('f', 10), ('g', 11)) AS labels(energy_label, label_rank)
CROSS JOIN cities
LEFT JOIN periods ON periods.city = cities.city AND lower(periods.energy_label) = labels.energy_label
GROUP BY labels.energy_label, labels.label_rank, cities.city
