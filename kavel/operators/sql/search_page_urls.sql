-- Result-page URLs 1..166 of the one search over the selected areas.
SELECT CAST(p AS INTEGER) AS page,
       'https://www.woonsite.example' || '/zoeken/koop?selected_area=['
       || (SELECT string_agg('"' || slug || '"', ',' ORDER BY area_id) FROM search_areas WHERE selected)
       || ']&availability=["unavailable"]&search_result=' || CAST(p AS VARCHAR) AS url
FROM range(1, 167) AS pages(p)
