SELECT invoice_id, transition FROM @billing_events
