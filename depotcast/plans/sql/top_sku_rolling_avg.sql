SELECT week_start_date, sum(units_requested)::BIGINT AS weekly_demand,
       floor(100 * sum(weekly_demand) OVER recent / count(*) OVER recent + 0.5) / 100
           AS rolling_4wk_avg
FROM clean_demand
SEMI JOIN (
    SELECT sku_id FROM clean_demand GROUP BY sku_id
    ORDER BY sum(units_requested) DESC, sku_id LIMIT 1
) USING (sku_id)
GROUP BY week_start_date
WINDOW recent AS (ORDER BY week_start_date ROWS 3 PRECEDING)
ORDER BY week_start_date
LIMIT 15
