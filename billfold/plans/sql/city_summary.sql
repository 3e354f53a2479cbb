SELECT city, count(DISTINCT customer_id) AS total_users,
    coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS total_revenue,
    sum(bill_due)::DOUBLE / count(bill_due) AS avg_bill
FROM invoices
WHERE city IS NOT NULL
GROUP BY city
