SELECT location_name,
       sum(units_requested)::BIGINT AS total_demand,
       floor(100 * total_demand / count(*) + 0.5) / 100 AS avg_weekly_demand,
       count(DISTINCT sku_id) AS distinct_skus_rented
FROM clean_demand JOIN clean_location USING (location_id)
WHERE location_name IS NOT NULL
GROUP BY location_name
