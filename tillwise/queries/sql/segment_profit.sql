-- Profit per age group and gender.
SELECT ['18-24', '25-34', '35-44', '45-54', '55-64', '65+']
           [6 - len([bound FOR bound IN [25, 35, 45, 55, 65] IF age < bound])] AS age_group,
       gender,
       count(*) AS customer_count,
       avg(earned) AS avg_profit_per_customer,
       sum(earned)::DOUBLE AS segment_total_profit,
       avg(earned::DOUBLE / sales) AS avg_profit_per_transaction
FROM (
    SELECT gender, age, count(*) AS sales,
           sum(total_sale::DECIMAL(18, 2) - cogs::DECIMAL(18, 2) * quantity) AS earned
    FROM retail_sales
    GROUP BY customer_id, gender, age
)
GROUP BY ALL
ORDER BY avg_profit_per_customer DESC NULLS LAST, age_group, gender NULLS LAST
