-- Headline figures of the whole sales table.
WITH totals AS (
    SELECT count(*) AS total_records,
           count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT category) AS unique_categories,
           min(sale_date)::VARCHAR || ' - ' || max(sale_date)::VARCHAR AS date_range,
           sum(total_sale::DECIMAL(18, 2)) AS revenue,
           count(total_sale) AS amounts,
           sum(quantity)::BIGINT AS total_items_sold
    FROM retail_sales
)
SELECT total_records, unique_customers, unique_categories, date_range,
       revenue::DOUBLE AS total_revenue,
       sign(revenue) * (((abs(revenue) * 200)::HUGEINT + amounts) // nullif(2 * amounts, 0)) / 100
           AS avg_transaction,
       total_items_sold
FROM totals
