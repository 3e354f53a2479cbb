WITH split AS (
    SELECT file_name, line,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]+("[^,"]*"[^,"]*)*|),){8}')
            AS has_eight,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM invoice_csv_lines
    WHERE file_name LIKE 'part-%.csv' AND line NOT IN (
        '', 'customer_id,customer_name,city,plan,billing_month,usage_charges,gst_amount,bill_due')),
typed AS (
    SELECT *, list_transform(fields[6:8], lambda f: TRY_CAST(
        regexp_extract(f, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DECIMAL(18, 2)))
        AS amounts
    FROM split),
judged AS (SELECT *, has_eight AND list_count(amounts) = list_count(fields[6:8]) AS ok FROM typed)
SELECT file_name, fields[1] AS customer_id, fields[2] AS customer_name, fields[3] AS city,
    fields[4] AS plan, fields[5] AS billing_month, amounts[1] AS usage_charges,
    amounts[2] AS gst_amount, amounts[3] AS bill_due
FROM judged WHERE ok
UNION ALL BY NAME
SELECT file_name, line AS bad_line FROM judged WHERE NOT ok
