-- How often each category and each gender occurs.
SELECT column_name, value, count(*) AS frequency
FROM (SELECT category, gender FROM retail_sales) UNPIVOT (value FOR column_name IN (category, gender))
GROUP BY ALL
ORDER BY column_name, frequency DESC, value
