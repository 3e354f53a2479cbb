SELECT customer_id, time_index, count(*) AS n_invoices, count(*) FILTER (nth = 1) AS n_distinct,
    coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS billed,
    coalesce(sum(bill_due) FILTER (nth > 1), 0)::DECIMAL(28, 2) AS billed_again,
    min(invoice_id) AS first_invoice_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, time_index, customer_name, city, plan,
                                              usage_charges, gst_amount, bill_due) AS nth
    FROM @dated_invoices)
WHERE customer_id IS NOT NULL AND time_index IS NOT NULL
GROUP BY customer_id, time_index
HAVING count(*) > 1
