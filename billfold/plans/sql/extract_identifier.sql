SELECT path, customer_id FROM @extract_invoice_fields
