-- Without look-ahead in patterns, a rate is hidden by replacing its decimal point.
WITH entries AS (
    SELECT path, unnest(regexp_extract_all(
        regexp_replace(text, '\.([0-9]{2}%)', '#\1', 'g'),
        '(?s)GST.{0,50}?([0-9,]+\.[0-9]{2})', 1)) AS printed
    FROM invoice_texts),
amounts AS (
    SELECT path, TRY_CAST(replace(printed, ',', '') AS DECIMAL(18, 2)) AS amount FROM entries)
SELECT path, count(amount)::INT AS n_tax_entries, sum(amount)::DECIMAL(28, 2) AS full_tax,
    gst_amount AS first_match_tax, (sum(amount) - gst_amount)::DECIMAL(28, 2) AS tax_missed
FROM @extract_invoice_fields LEFT JOIN amounts USING (path)
GROUP BY path, gst_amount
