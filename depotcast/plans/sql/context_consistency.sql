SELECT location_id, week_start_date,
       count(*) AS row_count,
       count(DISTINCT row(production_type, production_size, production_count)) AS contexts,
       count(*) FILTER (production_count > 0 AND production_type = 'No Active Production')
           AS unexplained_rows
FROM clean_demand
GROUP BY ALL
HAVING contexts > 1 OR unexplained_rows > 0
