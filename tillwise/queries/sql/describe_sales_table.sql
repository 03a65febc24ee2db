-- Each column's type, as Spark spells it, with its nulls and distinct values.
WITH layout AS (
    SELECT column_name, row_number() OVER () AS column_position, column_type, "null" = 'YES' AS nullable
    FROM (DESCRIBE retail_sales)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM retail_sales)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT column_name, column_position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS column_type,
       nullable,
       count(name) - count(value) AS null_count,
       count(DISTINCT if(column_type = 'DOUBLE' AND value = '-0.0', '0.0', value)) AS distinct_count
FROM layout
LEFT JOIN cells ON name = column_name
GROUP BY ALL
ORDER BY column_position
