-- Each category's profit at exact unit costs, and by how much unit costs in whole cents would misstate it.
WITH costed AS (
    SELECT category, quantity, price_per_unit::DECIMAL(14, 2) AS price,
           price * (1 - coalesce(margin, 0.35)::DECIMAL(3, 2))::DECIMAL(3, 2) AS cost
    FROM till_sales
    LEFT JOIN category_margins USING (category)
    WHERE quantity IS NOT NULL AND price_per_unit IS NOT NULL
)
SELECT category, sum(quantity * price)::DOUBLE AS revenue, sum(quantity * cost)::DOUBLE AS total_cogs,
       (sum(quantity * price) - sum(quantity * cost))::DOUBLE AS profit,
       100 * profit / nullif(revenue, 0) AS margin_pct,
       sum(quantity * (cost - round(cost, 2)))::DOUBLE AS rounding_gap
FROM costed
GROUP BY category
