-- The current version of every sale.
WITH winners AS (
    FROM (
        SELECT *, received_at AS updated_at, 'delivery' AS change_kind FROM retail_sales
        UNION ALL BY NAME
        SELECT *, corrected_at AS updated_at FROM sale_corrections WHERE change_kind IN ('upsert', 'delete')
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, correction_id DESC NULLS LAST) = 1
)
SELECT id, sale_date, sale_time, customer_id, gender, age, category, quantity, price_per_unit, cogs, total_sale,
       product_id, is_refund, updated_at
FROM winners
WHERE change_kind <> 'delete'
