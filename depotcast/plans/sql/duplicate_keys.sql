SELECT sku_id, location_id, week_start_date,
       count(*) AS n,
       count(DISTINCT row(production_type, production_size, production_count, season,
                          units_requested)) AS versions
FROM fact_demand_weekly
GROUP BY ALL
HAVING n > 1
