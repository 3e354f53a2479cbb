SELECT path, customer_id, bill_due, stated_bill_due,
    (stated_bill_due - bill_due)::DECIMAL(18, 2) AS difference,
    CASE WHEN customer_id IS NOT NULL
        THEN sum(stated_bill_due - bill_due) OVER (PARTITION BY customer_id)
    END::DECIMAL(28, 2) AS customer_difference
FROM @extract_invoice_fields
WHERE stated_bill_due <> bill_due
