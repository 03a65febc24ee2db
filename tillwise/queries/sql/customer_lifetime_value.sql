-- Every customer's buying rate projected over a year, and their value tier.
SELECT customer_id,
       spend::DOUBLE AS total_revenue,
       mean_sale AS avg_transaction_value,
       sales AS total_transactions,
       days AS customer_lifespan_days,
       if(days > 0, sales / (days + 1), sales) AS purchase_frequency_per_day,
       mean_sale * purchase_frequency_per_day * 365 AS estimated_annual_value,
       CASE WHEN spend >= 1000 THEN 'High Value'
            WHEN spend >= 500 THEN 'Medium Value'
            WHEN spend >= 200 THEN 'Low Value'
            ELSE 'Very Low Value' END AS value_segment
FROM (
    SELECT customer_id, count(*) AS sales, max(sale_date) - min(sale_date) AS days,
           sum(total_sale::DECIMAL(18, 2)) AS spend, avg(total_sale::DECIMAL(18, 2)) AS mean_sale
    FROM retail_sales
    GROUP BY ALL
)
ORDER BY spend DESC NULLS LAST, customer_id NULLS LAST
