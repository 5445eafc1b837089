SELECT data_split,
       (SELECT min(week_start_date) FROM split_demand WHERE date_age = 10) AS cutoff_date,
       count(DISTINCT week_start_date) AS weeks,
       min(week_start_date) AS first_week,
       max(week_start_date) AS last_week,
       count(*) AS row_count
FROM split_demand
GROUP BY data_split
