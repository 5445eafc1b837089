-- Clean demand with the side of the time split on which each row lies.
SELECT *,
       dense_rank() OVER (ORDER BY week_start_date DESC) AS date_age,
       CASE WHEN date_age <= 10 THEN 'test' ELSE 'train' END AS data_split
FROM clean_demand
