-- The five earlier sales of each home's neighbourhood that are closest in area.
WITH base AS (
    SELECT funda_id, last_asking_price, surface_area, sell_date, offer_since, neighborhood, city
    FROM listings
    WHERE last_asking_price IS NOT NULL AND surface_area IS NOT NULL
      AND sell_duration IS NOT NULL AND sell_date IS NOT NULL AND offer_since IS NOT NULL
      AND city IS NOT NULL AND energy_label IS NOT NULL
      AND city IN ('Amsterdam', 'Rotterdam', 'Den', 'Groningen', 'Tilburg', 'Eindhoven', 'Utrecht')
)
SELECT home.funda_id,
       CAST(row_number() OVER (
           PARTITION BY home.funda_id
           ORDER BY abs(sale.surface_area - home.surface_area), sale.sell_date DESC, sale.funda_id) AS INTEGER) AS rank,
       sale.funda_id AS comparable_id,
       sale.last_asking_price AS comparable_price,
       CAST(sale.surface_area - home.surface_area AS BIGINT) AS area_difference
FROM base AS home
JOIN base AS sale
  ON sale.city = home.city AND sale.neighborhood = home.neighborhood
 AND sale.sell_date < home.offer_since AND sale.funda_id <> home.funda_id
QUALIFY rank <= 5
