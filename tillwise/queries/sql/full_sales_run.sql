-- The manifest of the twenty analyses of the loaded and filtered CSV deliveries.
WITH loaded AS {{load_sales_csv}},
retail_sales AS (FROM loaded WHERE total_sale BETWEEN 1 AND 10000)
FROM {{run_all_analyses}}
UNION ALL
SELECT 'data', 'loaded', count(*), sum(total_sale::DECIMAL(18, 2))::DOUBLE FROM loaded
UNION ALL
SELECT 'data', 'processed', count(*), sum(total_sale::DECIMAL(18, 2))::DOUBLE FROM retail_sales
