SELECT invoice_id, time_index FROM @dated_invoices
