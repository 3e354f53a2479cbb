SELECT invoice_id, prev_plan, prev_plan_rank FROM @billing_events
