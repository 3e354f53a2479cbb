SELECT customer_id, total_paid, active_months, max_bill, min_bill, last_seen_time, current_plan,
    is_churned
FROM @customer_revenue
JOIN @customer_churn USING (customer_id)
LEFT JOIN (
    SELECT customer_id, last(plan ORDER BY time_index, invoice_id) AS current_plan
    FROM @dated_invoices
    WHERE time_index IS NOT NULL
    GROUP BY customer_id) USING (customer_id)
