SELECT * EXCLUDE (plan_rank, time_index)
    REPLACE (nullif(regexp_extract(billing_month, '[A-Za-z]+'), '') AS billing_month)
FROM @dated_invoices
ORDER BY customer_id NULLS LAST, billing_year NULLS LAST, month_num NULLS LAST, invoice_id
