SELECT production_size,
       floor(100 * sum(units_requested) / count(*) + 0.5) / 100 AS avg_weekly_demand,
       coalesce(reading, 'No active production') AS interpretation
FROM clean_demand
LEFT JOIN (
    VALUES ('Large', 'High equipment need'), ('Medium', 'Moderate equipment need'),
           ('Small', 'Low equipment need')
) AS readings (production_size, reading) USING (production_size)
GROUP BY production_size, reading
