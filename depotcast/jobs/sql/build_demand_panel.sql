SELECT sku_id, location_id, week_start_date,
       CASE WHEN s.production_count > 0 THEN s.production_type END AS production_type,
       CASE WHEN s.production_count > 0 THEN s.production_size END AS production_size,
       greatest(s.production_count, 0) AS production_count,
       CASE WHEN month(week_start_date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(week_start_date) <= 5 THEN 'Spring'
            WHEN month(week_start_date) <= 8 THEN 'Summer'
            ELSE 'Fall' END AS season,
       units_requested
FROM dense_panel
LEFT JOIN (SELECT DISTINCT * FROM production_schedule) AS s USING (location_id, week_start_date)
