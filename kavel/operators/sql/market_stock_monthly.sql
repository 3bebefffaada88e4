-- Stock at the start of each month, homes offered and sold in it, per city, counted month by month.
WITH homes AS (
    SELECT city, offer_since, sell_date
    FROM listings
    WHERE last_asking_price IS NOT NULL AND surface_area IS NOT NULL
      AND sell_duration IS NOT NULL AND sell_date IS NOT NULL AND offer_since IS NOT NULL
      AND energy_label IS NOT NULL AND sell_date >= offer_since
      AND city IN ('Amsterdam', 'Rotterdam', 'Den', 'Groningen', 'Tilburg', 'Eindhoven', 'Utrecht')
),
months AS (
    SELECT city, CAST(unnest(generate_series(date_trunc('month', min(offer_since)), date_trunc('month', max(sell_date)),
                                             INTERVAL 1 MONTH)) AS DATE) AS month
    FROM homes GROUP BY city
)
SELECT month, city,
       count(*) FILTER (WHERE offer_since < month AND sell_date >= month) AS stock,
       count(*) FILTER (WHERE date_trunc('month', offer_since) = month) AS offered,
       count(*) FILTER (WHERE date_trunc('month', sell_date) = month) AS sold
FROM months JOIN homes USING (city)
GROUP BY month, city
