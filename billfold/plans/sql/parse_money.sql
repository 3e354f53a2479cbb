SELECT *, TRY_CAST(replace(printed, ',', '') AS DECIMAL(18, 2)) AS amount
FROM (
    SELECT path, (generate_subscripts(found, 1) - 1)::INT AS place, unnest(found) AS printed
    FROM (SELECT path, regexp_extract_all(text, '[0-9,]+\.[0-9]{2}') AS found FROM invoice_texts))
