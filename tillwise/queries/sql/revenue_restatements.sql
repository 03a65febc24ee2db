-- Each month's revenue three days after its end, and the changes since.
WITH history AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at, correction_id NULLS FIRST) AS replaced_at
    FROM (
        SELECT *, received_at AS updated_at, 'delivery' AS change_kind FROM retail_sales
        UNION ALL BY NAME
        SELECT *, corrected_at AS updated_at FROM sale_corrections WHERE change_kind IN ('upsert', 'delete')
    )
),
judged AS (
    SELECT strftime(sale_date, '%Y-%m') AS month, total_sale::DECIMAL(18, 2) AS total,
           (last_day(sale_date) + 4)::TIMESTAMP AS closed_at,
           replaced_at IS NULL AS is_current,
           updated_at < closed_at AND (is_current OR replaced_at >= closed_at) AS was_reported
    FROM history
    WHERE change_kind <> 'delete' AND sale_date IS NOT NULL
),
months AS (
    SELECT month,
           coalesce(sum(total) FILTER (was_reported), 0) AS reported,
           coalesce(sum(total) FILTER (NOT was_reported), 0) AS added,
           coalesce(sum(total) FILTER (NOT is_current), 0) AS withdrawn
    FROM judged
    WHERE was_reported OR is_current
    GROUP BY month
)
SELECT month, reported::DOUBLE AS reported_revenue, added::DOUBLE AS added_revenue,
       withdrawn::DOUBLE AS withdrawn_revenue, (reported + added - withdrawn)::DOUBLE AS current_revenue,
       100 * (added - withdrawn)::DOUBLE / nullif(reported, 0)::DOUBLE AS restatement_pct
FROM months
ORDER BY month
