-- Customers and revenue per value tier.
SELECT value_segment,
       count(*) AS customer_count,
       sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS segment_revenue,
       avg(total_revenue::DECIMAL(18, 2)) AS avg_customer_value,
       avg(total_transactions) AS avg_transactions_per_customer
FROM {{customer_lifetime_value}}
GROUP BY ALL
ORDER BY avg_customer_value DESC NULLS LAST
