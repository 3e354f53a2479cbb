SELECT path, city AS value FROM @extract_invoice_fields
