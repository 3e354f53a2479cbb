SELECT path, billing_month FROM @extract_invoice_fields
