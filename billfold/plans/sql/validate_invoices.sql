SELECT invoice_id, reasons = '' AS accepted, reasons
FROM (
    SELECT invoice_id, concat_ws(',',
        CASE WHEN NOT regexp_full_match(coalesce(customer_id, ''), 'CUST[0-9]+')
            THEN 'customer_id' END,
        CASE WHEN coalesce(city, '') = '' THEN 'city' END,
        CASE WHEN plan_rank IS NULL THEN 'plan' END,
        CASE WHEN billing_year IS NULL THEN 'year' END,
        CASE WHEN month_num IS NULL THEN 'month' END,
        CASE WHEN least(coalesce(usage_charges, -1), coalesce(gst_amount, -1),
                        coalesce(bill_due, -1)) < 0 THEN 'amount' END,
        CASE WHEN usage_charges::DECIMAL(28, 2) + gst_amount <> bill_due
            THEN 'total' END) AS reasons
    FROM @dated_invoices)
