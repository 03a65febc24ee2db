-- Each till record once, with its unit cost and line total.
SELECT DISTINCT ON (id) * FROM {{prepare_sales_dataset}}
