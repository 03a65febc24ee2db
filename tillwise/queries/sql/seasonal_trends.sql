-- Revenue per month of the year against the mean month.
SELECT *, revenue / nullif(avg(revenue::DECIMAL(18, 2)) OVER (), 0) AS seasonal_index
FROM (
    SELECT month(sale_date) AS month_of_year, sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM retail_sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
ORDER BY month_of_year
