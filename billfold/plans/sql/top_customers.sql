WITH totals AS (
    SELECT period, customer_id, coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS total_paid
    FROM (SELECT *, unnest(['all', billing_year::VARCHAR]) AS period FROM @dated_invoices)
    WHERE customer_id IS NOT NULL AND period IS NOT NULL
    GROUP BY period, customer_id)
SELECT period,
    (row_number() OVER (PARTITION BY period ORDER BY total_paid DESC, customer_id))::INT AS rank,
    customer_id, total_paid
FROM totals
QUALIFY rank <= 10
