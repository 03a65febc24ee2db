-- The twenty combinations of category, price and cost that earn the most.
SELECT category,
       price_per_unit,
       (price_per_unit::DECIMAL(18, 2) - cogs::DECIMAL(18, 2))::DOUBLE AS unit_profit,
       100 * unit_profit / nullif(price_per_unit, 0) AS unit_margin_pct,
       sum(quantity)::BIGINT AS total_quantity_sold,
       sum(total_sale::DECIMAL(18, 2) - cogs::DECIMAL(18, 2) * quantity)::DOUBLE AS total_profit_contribution,
       count(*) AS transaction_count
FROM retail_sales
GROUP BY category, price_per_unit, cogs
HAVING transaction_count >= 5
ORDER BY total_profit_contribution DESC NULLS LAST, category, price_per_unit, cogs
LIMIT 20
