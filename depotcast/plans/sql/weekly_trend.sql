SELECT week_start_date, sum(units_requested)::BIGINT AS total_demand,
       avg(total_demand) OVER (ORDER BY week_start_date ROWS 7 PRECEDING) AS rolling_8wk
FROM demand_with_category
GROUP BY week_start_date
