-- The invoices with their period parsed and their plan ranked.
SELECT *, billing_year * 12 + month_num AS time_index
FROM (
    SELECT *,
        TRY_CAST(regexp_extract(billing_month, '[0-9]{4}') AS INT) AS billing_year,
        list_position(
            ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
             'September', 'October', 'November', 'December'],
            regexp_extract(billing_month, '[A-Za-z]+')) AS month_num,
        list_position(['Silver', 'Gold', 'Platinum'], plan) AS plan_rank
    FROM invoices)
