SELECT invoice_id, customer_id, transition
FROM @billing_events
WHERE lower(transition) = 'silver_to_gold'
