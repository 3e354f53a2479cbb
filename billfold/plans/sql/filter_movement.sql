SELECT invoice_id, customer_id, transition FROM @billing_events WHERE plan_change > 0
