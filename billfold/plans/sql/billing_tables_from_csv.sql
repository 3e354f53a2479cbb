WITH invoices AS (FROM @load_invoice_csv WHERE bad_line IS NULL)
SELECT customer_id, n_events, total_paid, active_months, avg_monthly_bill, last_seen_time,
    months_since_last_seen, is_churned
FROM (SELECT customer_id, count(*) AS n_events FROM invoices GROUP BY customer_id)
JOIN @customer_revenue USING (customer_id)
JOIN @customer_churn USING (customer_id)
