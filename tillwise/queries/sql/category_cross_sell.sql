-- The twenty most common whole sets of two or more categories.
SELECT array_to_string(bought, ', ') AS categories_bought,
       count(*) AS customer_count,
       len(bought) AS category_count
FROM (
    SELECT list_sort(list(DISTINCT category)) AS bought
    FROM retail_sales
    WHERE category IS NOT NULL
    GROUP BY customer_id
)
WHERE len(bought) > 1
GROUP BY ALL
ORDER BY customer_count DESC, categories_bought, category_count
LIMIT 20
