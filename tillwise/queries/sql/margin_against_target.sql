-- Each product's profit against the margin planned for its catalogue category.
SELECT product_id, p.category,
       coalesce(margin, 0.35) AS target_margin,
       sum(total)::DOUBLE AS revenue,
       sum(total - cost)::DOUBLE AS profit,
       100 * profit / nullif(revenue, 0) AS margin_pct,
       (sum(total - cost) - target_margin::DECIMAL(5, 2) * sum(total))::DOUBLE AS profit_gap,
       count(*) FILTER (price_per_unit < list_price) AS below_list_rows,
       count(*) FILTER (price_per_unit < cogs) AS below_cost_rows
FROM (SELECT *, total_sale::DECIMAL(18, 2) AS total, cogs::DECIMAL(18, 2) * quantity AS cost FROM retail_sales)
LEFT JOIN retail_products AS p USING (product_id)
LEFT JOIN category_margins AS m ON m.category = p.category
WHERE product_id IS NOT NULL AND total - cost IS NOT NULL
GROUP BY product_id, p.category, margin
