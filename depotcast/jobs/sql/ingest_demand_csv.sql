WITH split AS (
    SELECT raw_line,
           regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM demand_csv_lines
), unquoted AS (
    SELECT [nullif(CASE WHEN p[1] = '"' THEN replace(p[2:-2], '""', '"') ELSE p END, '')
            FOR p IN pieces] AS f
    FROM split
    WHERE len(pieces) = 8 AND array_to_string(pieces, ',') = raw_line
)
SELECT f[1] AS sku_id, f[2] AS location_id, try_cast(f[3] AS DATE) AS week_start_date,
       f[4] AS production_type, f[5] AS production_size,
       try_cast(f[6] AS BIGINT) AS production_count, f[7] AS season,
       try_cast(f[8] AS BIGINT) AS units_requested
FROM unquoted
WHERE (f[3] IS NULL OR length(f[3]) = 10 AND week_start_date::VARCHAR = f[3])
  AND (f[6] IS NULL OR regexp_full_match(f[6], '[+-]?\d+') AND production_count IS NOT NULL)
  AND (f[8] IS NULL OR regexp_full_match(f[8], '[+-]?\d+') AND units_requested IS NOT NULL)
