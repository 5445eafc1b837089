WITH RECURSIVE steps AS (
    SELECT sku_id, location_id, 0 AS weeks_ahead, max(week_start_date) AS week_start_date,
           list(units_requested::DOUBLE ORDER BY clean_demand.week_start_date DESC)[:4] AS latest
    FROM clean_demand
    GROUP BY sku_id, location_id
    HAVING count(*) >= 4 AND max(week_start_date) = (SELECT max(week_start_date) FROM clean_demand)
    UNION ALL
    SELECT sku_id, location_id, weeks_ahead + 1, week_start_date + 7,
           list_prepend(list_avg(latest), latest[:3])
    FROM steps
    WHERE weeks_ahead < 12
)
SELECT * EXCLUDE (latest), latest[1] AS forecast FROM steps WHERE weeks_ahead > 0
