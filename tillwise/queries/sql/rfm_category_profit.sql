-- What each RFM segment buys and earns in each category.
SELECT customer_segment, category,
       count(DISTINCT [s.customer_id]) AS customers,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       sum(total_sale::DECIMAL(18, 2) - cogs::DECIMAL(18, 2) * quantity)::DOUBLE AS profit
FROM retail_sales AS s
JOIN {{rfm_scores}} AS r ON r.customer_id IS NOT DISTINCT FROM s.customer_id
GROUP BY ALL
