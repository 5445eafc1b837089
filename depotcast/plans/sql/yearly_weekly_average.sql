SELECT year, count(DISTINCT week_start_date) AS weeks,
       sum(units_requested) / weeks AS avg_weekly_total
FROM demand_with_category
GROUP BY year
