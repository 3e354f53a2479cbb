SELECT invoice_id, customer_id, bill_due FROM @dated_invoices WHERE billing_year = 2024
