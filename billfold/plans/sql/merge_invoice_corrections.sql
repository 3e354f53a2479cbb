SELECT customer_id, time_index, invoice_id, plan, bill_due,
    count(*) OVER (PARTITION BY customer_id, time_index) AS n_versions
FROM @dated_invoices
WHERE customer_id IS NOT NULL AND time_index IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, time_index ORDER BY received_at DESC, invoice_id DESC) = 1
