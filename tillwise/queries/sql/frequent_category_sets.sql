-- The sets of categories that one percent of the customers buy from, grown by one category at a time.
WITH RECURSIVE buyers AS (
    SELECT DISTINCT customer_id, category FROM retail_sales WHERE customer_id IS NOT NULL AND category IS NOT NULL
),
everyone AS (SELECT count(DISTINCT customer_id) AS customers FROM buyers),
supporters AS (
    SELECT customer_id, [category] AS categories FROM buyers
    UNION ALL
    SELECT s.customer_id, list_append(s.categories, b.category)
    FROM supporters AS s
    JOIN buyers AS b ON b.customer_id = s.customer_id AND b.category > s.categories[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY s.categories, b.category) >= (FROM everyone)
)
SELECT categories, len(categories) AS set_size, count(*) AS customer_count, count(*) / (FROM everyone) AS support
FROM supporters
WHERE len(categories) > 1
GROUP BY categories
