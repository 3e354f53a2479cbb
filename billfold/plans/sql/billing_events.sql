WITH history AS (
    SELECT *,
        CASE WHEN customer_id IS NOT NULL THEN lag(plan) OVER in_order END AS prev_plan,
        CASE WHEN customer_id IS NOT NULL THEN lag(plan_rank) OVER in_order END AS prev_plan_rank,
        CASE WHEN customer_id IS NOT NULL THEN max(time_index) OVER (PARTITION BY customer_id) END
            AS last_seen_time,
        max(time_index) OVER () AS end_time
    FROM @dated_invoices
    WINDOW in_order AS (
        PARTITION BY customer_id
        ORDER BY billing_year NULLS LAST, month_num NULLS LAST, invoice_id))
SELECT invoice_id, customer_id, customer_name, city, plan, usage_charges, gst_amount, bill_due,
    nullif(regexp_extract(billing_month, '[A-Za-z]+'), '') AS billing_month,
    billing_year, month_num, plan_rank, prev_plan, prev_plan_rank,
    plan_rank - prev_plan_rank AS plan_change,
    CASE WHEN plan_change IS NULL THEN 'new_customer' WHEN plan_change > 0 THEN 'upgrade'
         WHEN plan_change < 0 THEN 'downgrade' ELSE 'no_change' END AS movement_type,
    coalesce(prev_plan, 'NONE') || '_to_' || plan AS transition,
    time_index, last_seen_time,
    end_time - last_seen_time AS months_since_last_seen,
    CASE WHEN customer_id IS NOT NULL THEN coalesce(months_since_last_seen >= 6, false) END
        AS is_churned,
    CASE WHEN months_since_last_seen > 6 THEN 1 ELSE months_since_last_seen / 6 END
        AS churn_confidence
FROM history
