SELECT customer_id, coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS total_paid,
    sum(bill_due)::DOUBLE / count(bill_due) AS avg_monthly_bill,
    count(bill_due) AS active_months, max(bill_due) AS max_bill, min(bill_due) AS min_bill
FROM invoices
WHERE customer_id IS NOT NULL
GROUP BY customer_id
