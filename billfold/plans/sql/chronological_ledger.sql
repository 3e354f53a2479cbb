SELECT invoice_id,
    row_number() OVER (ORDER BY customer_id NULLS LAST, billing_year NULLS LAST,
                                month_num NULLS LAST, invoice_id) - 1 AS "position",
    customer_id, billing_year, month_num,
    CASE WHEN customer_id IS NOT NULL THEN sum(coalesce(bill_due, 0)) OVER (
        PARTITION BY customer_id ORDER BY billing_year NULLS LAST, month_num NULLS LAST, invoice_id)
    END::DECIMAL(28, 2) AS billed_so_far
FROM @dated_invoices
