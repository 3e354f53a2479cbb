SELECT invoice_id, billing_month, billing_year FROM @billing_events
