SELECT invoice_id, bill_due AS as_loaded,
    TRY_CAST(usage_charges::DECIMAL(28, 2) + gst_amount AS DECIMAL(18, 2)) AS bill_due
FROM invoices
