-- What is left in each table when the customers who have been inactive for over a year have expired.
WITH everything AS (
    SELECT 'retail_sales' AS table_name, customer_id, gender, age, sale_date AS day FROM retail_sales
    UNION ALL SELECT 'till_sales', customer_id, gender, age, sale_date FROM till_sales
    UNION ALL SELECT 'sale_corrections', customer_id, gender, age, sale_date FROM sale_corrections
    UNION ALL SELECT 'transaction_ledger', customer_id, NULL, NULL, transaction_date FROM transaction_ledger
    UNION ALL SELECT 'retail_customers', customer_id, gender, age, NULL FROM retail_customers
),
judged AS (
    SELECT *, customer_id IS NOT NULL
              AND coalesce(DATE '2024-12-31' - max(day) OVER (PARTITION BY customer_id) > 365, false) AS expired
    FROM everything
)
SELECT table_name,
       count(expired) FILTER (NOT expired OR table_name <> 'retail_customers') AS row_count,
       count(customer_id) FILTER (NOT expired) AS rows_with_customer,
       count(gender) FILTER (NOT expired) AS rows_with_gender,
       count(age) FILTER (NOT expired) AS rows_with_age,
       count(DISTINCT customer_id) FILTER (NOT expired) AS customers,
       count(*) FILTER (expired) AS affected_rows
FROM (
    SELECT unnest(['retail_sales', 'till_sales', 'sale_corrections', 'transaction_ledger', 'retail_customers'])
) AS names(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
