-- One row for each month in which a customer was invoiced.
SELECT customer_id, time_index, sum(bill_due) AS billed, count(bill_due) AS n_bills,
    min(time_index) OVER (PARTITION BY customer_id) AS first_time
FROM @dated_invoices
WHERE customer_id IS NOT NULL AND time_index IS NOT NULL
GROUP BY customer_id, time_index
