-- Daily revenue and profit of the current version of every sale.
WITH winners AS (
    FROM (
        SELECT *, received_at AS updated_at, 'delivery' AS change_kind FROM retail_sales
        UNION ALL BY NAME
        SELECT *, corrected_at AS updated_at FROM sale_corrections WHERE change_kind IN ('upsert', 'delete')
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, correction_id DESC NULLS LAST) = 1
)
SELECT sale_date,
       count(*) AS transactions,
       sum(total_sale::DECIMAL(18, 2))::DOUBLE AS revenue,
       sum(total_sale::DECIMAL(18, 2) - cogs::DECIMAL(18, 2) * quantity)::DOUBLE AS profit,
       count(correction_id) AS corrected_sales
FROM winners
WHERE change_kind <> 'delete'
GROUP BY sale_date
