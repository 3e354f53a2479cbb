WITH latest AS (
    SELECT *, max(time_index) OVER () - time_index AS silence
    FROM @dated_invoices
    WHERE time_index IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY time_index DESC, invoice_id DESC) = 1)
SELECT city, plan, count(*) AS n_customers, count(*) FILTER (silence >= 6) AS n_churned,
    n_churned / n_customers AS churn_rate,
    count(*) FILTER (silence BETWEEN 1 AND 5) AS n_at_risk,
    coalesce(sum(bill_due) FILTER (silence BETWEEN 1 AND 5), 0)::DECIMAL(28, 2) AS bills_at_risk
FROM latest
WHERE customer_id IS NOT NULL AND city IS NOT NULL AND plan IS NOT NULL
GROUP BY city, plan
