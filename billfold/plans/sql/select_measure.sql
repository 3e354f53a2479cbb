SELECT invoice_id, gst_amount AS measure FROM invoices
