SELECT equipment_category,
       avg(units_requested) FILTER (production_type = 'Feature Film') AS feature_film,
       avg(units_requested) FILTER (production_type = 'Television') AS television,
       avg(units_requested) FILTER (production_type = 'Commercial') AS commercial,
       avg(units_requested) FILTER (production_type = 'Documentary') AS documentary,
       avg(units_requested) FILTER (production_type = 'Music Video') AS music_video
FROM demand_with_category
WHERE equipment_category IS NOT NULL
GROUP BY equipment_category
HAVING coalesce(feature_film, television, commercial, documentary, music_video) IS NOT NULL
