SELECT count(*) AS n_events, count(DISTINCT customer_id) AS n_customers
FROM @billing_events
WHERE plan_change > 0
