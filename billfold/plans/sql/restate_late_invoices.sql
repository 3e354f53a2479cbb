WITH first_load AS (FROM invoices WHERE received_at < DATE '2024-07-01'),
earlier AS (WITH invoices AS (FROM first_load) FROM @billing_events)
SELECT a.invoice_id, a.customer_id,
    a.prev_plan AS old_prev_plan, b.prev_plan AS new_prev_plan,
    a.movement_type AS old_movement_type, b.movement_type AS new_movement_type,
    a.is_churned AS old_is_churned, b.is_churned AS new_is_churned
FROM earlier a JOIN @billing_events b USING (invoice_id)
WHERE a.prev_plan IS DISTINCT FROM b.prev_plan OR a.movement_type <> b.movement_type
    OR a.is_churned IS DISTINCT FROM b.is_churned
