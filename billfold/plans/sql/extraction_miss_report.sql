WITH fields AS (
    SELECT path, CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE '' END AS office,
        coalesce(text, '') <> '' AS has_text,
        unnest(['customer_id', 'customer_name', 'city', 'plan', 'billing_month', 'usage_charges',
                'gst_amount', 'stated_bill_due']) AS field,
        unnest([customer_id IS NULL, customer_name IS NULL, city IS NULL, plan IS NULL,
                billing_month IS NULL, usage_charges IS NULL, gst_amount IS NULL,
                stated_bill_due IS NULL]) AS is_null
    FROM invoice_texts JOIN @extract_invoice_fields USING (path))
SELECT office, field, count(*) AS n_documents, count(*) FILTER (NOT has_text) AS n_without_text,
    count(*) FILTER (has_text AND is_null) AS n_missed,
    n_missed / nullif(n_documents - n_without_text, 0) AS miss_rate,
    min(path) FILTER (has_text AND is_null) AS example_path
FROM fields
GROUP BY office, field
