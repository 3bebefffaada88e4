-- Days on the market in up to 200 equal bins shared by all cities, counted per city.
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
bounds AS (SELECT min(sell_duration) AS lo, max(sell_duration) AS hi FROM periods),
width AS (SELECT lo, CAST(ceil((hi - lo + 1) / 200.0) AS INTEGER) AS w FROM bounds),
binned AS (
    SELECT CAST(floor((sell_duration - lo) / CAST(w AS DOUBLE)) AS INTEGER) AS bin, lo, w, city
    FROM periods, width
)
SELECT bin, CAST(lo + bin * w AS INTEGER) AS bin_start, CAST(lo + bin * w + w AS INTEGER) AS bin_end,
       city, count(*) AS n
FROM binned GROUP BY bin, lo, w, city
