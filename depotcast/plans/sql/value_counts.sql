SELECT production_type, count(*) AS row_count FROM clean_demand GROUP BY ALL
