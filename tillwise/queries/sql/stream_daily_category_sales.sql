-- Sales, profit and late rows per day and category.
SELECT sale_date, category,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       sum(quantity)::BIGINT AS items_sold,
       sum(total_sale::DECIMAL(18, 2) - cogs::DECIMAL(18, 2) * quantity)::DOUBLE AS profit,
       count(*) FILTER (received_at::DATE > sale_date) AS late_rows
FROM retail_sales
GROUP BY ALL
