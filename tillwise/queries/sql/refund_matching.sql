-- Each refund with the customer's last purchase of that product.
WITH latest AS (
    SELECT *, coalesce(is_refund, total_sale < 0) IS TRUE AS refunded
    FROM retail_sales
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
)
SELECT r.id AS refund_id, r.customer_id, r.product_id, r.sale_date AS refund_date,
       abs(r.total_sale) AS refund_amount,
       p.id AS purchase_id, p.total_sale AS purchase_amount, r.sale_date - p.sale_date AS days_to_refund
FROM (FROM latest WHERE refunded) AS r
LEFT JOIN (FROM latest WHERE NOT refunded) AS p
    ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.sale_date <= r.sale_date
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.sale_date DESC, p.id DESC) = 1
