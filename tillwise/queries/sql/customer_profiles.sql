-- Everything known about each customer.
WITH activity AS (
    SELECT customer_id,
           sum(total_sale::DECIMAL(18, 2) - cogs::DECIMAL(18, 2) * quantity)::DOUBLE AS total_profit,
           min(sale_date) AS first_purchase,
           max(sale_date) AS last_purchase
    FROM retail_sales
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
favourites AS (
    SELECT customer_id, category AS favourite_category
    FROM retail_sales
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, register.customer_id IS NOT NULL AS registered, gender, age, city,
       coalesce(total_transactions, 0) AS transactions, total_revenue AS total_spent, total_profit,
       first_purchase, last_purchase, favourite_category, customer_segment, value_segment
FROM retail_customers AS register
FULL JOIN activity USING (customer_id)
LEFT JOIN favourites USING (customer_id)
LEFT JOIN {{rfm_scores}} USING (customer_id)
LEFT JOIN {{customer_lifetime_value}} USING (customer_id)
