WITH printed AS (
    SELECT path,
        regexp_extract(text, 'CUST[0-9]+') AS customer_id,
        regexp_extract(text, 'Customer\s*Name\s*[:-]?\s*([A-Za-z ]+)', 1) AS customer_name,
        regexp_extract(text, 'City\s*[:-]?\s*([A-Za-z ]+)', 1) AS city,
        regexp_extract(text, 'Plan\s*[:-]?\s*([A-Za-z]+)', 1) AS plan,
        regexp_extract(text, 'Billing\s*Month\s*[:-]?\s*([A-Za-z]+\s+\d{4})', 1) AS period,
        regexp_extract(text, '(?s)(?:Usage\s*Charges|Total\s*Usage).{0,50}?([0-9,]+\.\d{2})', 1)
            AS used,
        regexp_extract(text, '(?s)GST.{0,50}?([0-9,]+\.\d{2})', 1) AS tax,
        regexp_extract(text,
            '(?s)(?:Total\s*Amount\s*Due|Bill\s*Due|Net\s*Payable).{0,50}?([0-9,]+\.\d{2})', 1)
                AS total
    FROM invoice_texts)
SELECT path, nullif(customer_id, '') AS customer_id,
    nullif(trim(customer_name), '') AS customer_name, nullif(trim(city), '') AS city,
    nullif(plan, '') AS plan, nullif(regexp_replace(period, '\s+', ' '), '') AS billing_month,
    TRY_CAST(replace(used, ',', '') AS DECIMAL(18, 2)) AS usage_charges,
    TRY_CAST(replace(tax, ',', '') AS DECIMAL(18, 2)) AS gst_amount,
    TRY_CAST(usage_charges::DECIMAL(28, 2) + gst_amount AS DECIMAL(18, 2)) AS bill_due,
    TRY_CAST(replace(total, ',', '') AS DECIMAL(18, 2)) AS stated_bill_due
FROM printed
