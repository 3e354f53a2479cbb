SELECT invoice_id, nullif(customer_id, '') AS customer_id,
    nullif(customer_name, '') AS customer_name,
    nullif(city, '') AS city, nullif(plan, '') AS plan, nullif(billing_month, '') AS billing_month,
    usage_charges, gst_amount, bill_due
FROM invoices
