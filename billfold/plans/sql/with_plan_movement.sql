SELECT invoice_id, plan_change, movement_type FROM @billing_events
