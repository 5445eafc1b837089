WITH ranked AS (
    SELECT sku_id, location_id, week_start_date,
           CASE WHEN equipment_category IS NOT NULL
                THEN dense_rank() OVER (ORDER BY equipment_category NULLS LAST) END AS category_no,
           dense_rank() OVER (ORDER BY location_id) AS location_no,
           dense_rank() OVER (ORDER BY production_type) AS type_no,
           dense_rank() OVER (ORDER BY production_size) AS size_no
    FROM clean_demand LEFT JOIN clean_equipment USING (sku_id)
)
SELECT sku_id, location_id, week_start_date,
       (category_no - 1)::INT AS category_flag,
       (categories + location_no - 1)::INT AS location_flag,
       (categories + locations + type_no - 1)::INT AS type_flag,
       (categories + locations + kinds + size_no - 1)::INT AS size_flag,
       (categories + locations + kinds + sizes)::INT AS flag_count
FROM ranked, (
    SELECT coalesce(max(category_no), 0) AS categories, max(location_no) AS locations,
           max(type_no) AS kinds, max(size_no) AS sizes
    FROM ranked
)
