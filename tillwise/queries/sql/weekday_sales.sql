-- Sales per day of the week, with its Polish name.
SELECT dayofweek(sale_date)::VARCHAR AS weekday_num,
       ['Niedziela', 'Poniedziałek', 'Wtorek', 'Środa', 'Czwartek', 'Piątek', 'Sobota']
           [dayofweek(sale_date) + 1] AS weekday_name,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       avg(total_sale::DECIMAL(18, 2)) AS avg_transaction
FROM retail_sales
GROUP BY ALL
ORDER BY weekday_num NULLS LAST
