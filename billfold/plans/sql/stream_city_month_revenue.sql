SELECT city, time_index, count(*) AS n_invoices, count(DISTINCT customer_id) AS total_users,
    coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS total_revenue,
    count(*) FILTER (year(received_at) * 12 + month(received_at) >= time_index + 2) AS n_late
FROM @dated_invoices
WHERE city IS NOT NULL AND time_index IS NOT NULL
GROUP BY city, time_index
