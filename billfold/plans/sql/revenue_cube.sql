SELECT city, plan, billing_year, count(*) AS n_invoices, count(DISTINCT customer_id) AS total_users,
    coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS total_revenue,
    sum(bill_due)::DOUBLE / count(bill_due) AS avg_bill
FROM @dated_invoices
GROUP BY CUBE (city, plan, billing_year)
HAVING count(*) > 0
    AND (city IS NOT NULL OR grouping(city) = 1)
    AND (plan IS NOT NULL OR grouping(plan) = 1)
    AND (billing_year IS NOT NULL OR grouping(billing_year) = 1)
