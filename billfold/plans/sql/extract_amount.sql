SELECT path, usage_charges AS amount FROM @extract_invoice_fields
