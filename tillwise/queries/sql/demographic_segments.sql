-- Spending and breadth of shopping per age group and gender.
SELECT ['18-24', '25-34', '35-44', '45-54', '55-64', '65+']
           [6 - len([bound FOR bound IN [25, 35, 45, 55, 65] IF age < bound])] AS age_group,
       gender,
       count(*) AS customer_count,
       avg(spend) AS avg_total_spent,
       avg(sales) AS avg_transactions,
       avg(spend::DOUBLE / nullif(amounts, 0)) AS avg_transaction_value,
       avg(breadth) AS avg_categories_per_customer
FROM (
    SELECT gender, age, count(*) AS sales, count(total_sale) AS amounts,
           sum(total_sale::DECIMAL(18, 2)) AS spend, count(DISTINCT category) AS breadth
    FROM retail_sales
    GROUP BY customer_id, gender, age
)
GROUP BY ALL
ORDER BY age_group, gender NULLS LAST
