SELECT equipment_category, week_start_date - days_earlier AS period_start,
       count(*) AS request_count, sum(units)::BIGINT AS total_units,
       sum(units) / 4 AS avg_weekly_demand
FROM valid_requests JOIN clean_equipment USING (sku_id),
     unnest([0, 7, 14, 21]) AS starts (days_earlier)
WHERE NOT is_late AND equipment_category IS NOT NULL
GROUP BY ALL
