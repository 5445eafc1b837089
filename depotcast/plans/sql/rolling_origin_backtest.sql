SELECT ((date_age + 9) // 10)::INT AS fold, model,
       min(week_start_date) AS first_week, max(week_start_date) AS last_week,
       count(*) AS n_observations, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       sum(abs(e)) / nullif(sum(units_requested), 0) AS wape
FROM (
    SELECT week_start_date, units_requested, unnest(['naive', 'ma4']) AS model,
           units_requested - unnest([naive_forecast, ma4_forecast]) AS e
    FROM baseline_forecasts
    WHERE ma4_forecast IS NOT NULL
)
JOIN (SELECT DISTINCT week_start_date, date_age FROM split_demand) USING (week_start_date)
GROUP BY fold, model
