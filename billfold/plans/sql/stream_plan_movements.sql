SELECT invoice_id, customer_id, prev_plan, plan, plan_change, movement_type
FROM @billing_events
WHERE plan_change <> 0
