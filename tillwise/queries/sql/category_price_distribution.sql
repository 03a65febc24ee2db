-- The range, mean and interpolated quartiles of each category's unit prices.
SELECT category, points[1] AS min_price, points[5] AS max_price, avg_price,
       points[2] AS price_p25, points[3] AS price_median, points[4] AS price_p75
FROM (
    SELECT category,
           avg(price_per_unit::DECIMAL(18, 2)) AS avg_price,
           quantile_cont(price_per_unit, [0, 0.25, 0.5, 0.75, 1]) AS points
    FROM retail_sales
    GROUP BY category
)
ORDER BY avg_price DESC NULLS LAST, category NULLS LAST
