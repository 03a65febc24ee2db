-- The five products with the most revenue in each city and quarter.
WITH sold AS (
    SELECT city, date_trunc('quarter', sale_date)::DATE AS quarter_start, product_id,
           sum(total_sale::DECIMAL(18, 2)) AS total, count(*) AS transactions
    FROM retail_sales
    LEFT JOIN retail_customers USING (customer_id)
    WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND total_sale IS NOT NULL
    GROUP BY ALL
)
SELECT city, quarter_start,
       row_number() OVER (market ORDER BY total DESC, product_id) AS revenue_rank,
       product_id, product_name, total::DOUBLE AS revenue, transactions,
       100 * revenue / nullif(sum(total) OVER market, 0)::DOUBLE AS revenue_share_pct
FROM sold
LEFT JOIN retail_products USING (product_id)
WINDOW market AS (PARTITION BY city, quarter_start)
QUALIFY revenue_rank <= 5
