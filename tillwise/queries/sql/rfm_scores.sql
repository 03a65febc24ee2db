-- Every customer's recency, frequency and spend as of 2024-12-31, with scores and segment.
SELECT customer_id,
       days AS days_since_last_purchase,
       sales AS transaction_frequency,
       spend::DOUBLE AS monetary_value,
       1 + len([bound FOR bound IN [30, 60, 90, 180] IF days <= bound]) AS recency_score,
       1 + len([bound FOR bound IN [3, 5, 7, 10] IF sales >= bound]) AS frequency_score,
       1 + len([bound FOR bound IN [100, 200, 500, 1000] IF spend >= bound]) AS monetary_score,
       recency_score + frequency_score + monetary_score AS rfm_total,
       CASE WHEN rfm_total >= 13 THEN 'Champions'
            WHEN rfm_total >= 11 THEN 'Loyal Customers'
            WHEN rfm_total >= 9 THEN 'Potential Loyalists'
            WHEN rfm_total >= 7 THEN 'New Customers'
            ELSE 'Lost Customers' END AS customer_segment
FROM (
    SELECT customer_id, DATE '2024-12-31' - max(sale_date) AS days, count(*) AS sales,
           sum(total_sale::DECIMAL(18, 2)) AS spend
    FROM retail_sales
    GROUP BY customer_id
)
