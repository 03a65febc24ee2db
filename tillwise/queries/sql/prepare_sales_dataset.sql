-- Till records with their unit cost and line total.
SELECT till_sales.*,
       round(price_per_unit::DECIMAL(18, 2) * (1 - coalesce(margin, 0.35)::DECIMAL(5, 2)), 2)::DOUBLE AS cogs,
       (quantity * price_per_unit::DECIMAL(18, 2))::DOUBLE AS total_sale
FROM till_sales
LEFT JOIN category_margins USING (category)
