SELECT equipment_category, weekly_buffer, count(*) AS n_observations,
       count(*) FILTER (units_requested <= ma4_forecast + weekly_buffer) AS covered_weeks,
       covered_weeks / count(*) AS achieved_level,
       sum(greatest(residual - weekly_buffer, 0)) AS short_units
FROM residuals
JOIN (
    SELECT equipment_category, 1.6448536269514722e0 * std_error AS weekly_buffer
    FROM error_by_category
    WHERE std_error IS NOT NULL
) USING (equipment_category)
GROUP BY equipment_category, weekly_buffer
