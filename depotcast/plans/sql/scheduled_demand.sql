SELECT sku_id, location_id, week_start_date,
       CASE WHEN implied < 0.001 THEN 0.001 ELSE implied END AS expected_demand
FROM (
    SELECT sku_id, location_id, week_start_date,
           baseline_rate * popularity_factor AS base,
           CASE production_size WHEN 'Small' THEN 0.5 WHEN 'Medium' THEN 1.0 WHEN 'Large' THEN 1.8
           END AS size_factor,
           CASE production_type
               WHEN 'Feature Film' THEN feature_film WHEN 'Television' THEN television
               WHEN 'Commercial' THEN commercial WHEN 'Documentary' THEN documentary
               WHEN 'Music Video' THEN music_video
           END AS affinity,
           CASE WHEN production_count > 0
                THEN base * size_factor * affinity * (0.6 + 0.4 * production_count)
                ELSE base * 0.05 END AS implied
    FROM clean_inventory
    JOIN clean_equipment USING (sku_id)
    JOIN (SELECT DISTINCT * FROM production_schedule) USING (location_id)
    LEFT JOIN demand_factors USING (equipment_category)
)
