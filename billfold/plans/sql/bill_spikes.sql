WITH months AS (FROM @customer_month_totals WHERE n_bills > 0)
SELECT a.customer_id, a.time_index, a.billed::DECIMAL(28, 2) AS billed, count(*)::INT AS n_earlier,
    sum(b.billed)::DOUBLE / count(*) AS usual_bill, a.billed::DOUBLE / usual_bill AS ratio
FROM months a JOIN months b
    ON a.customer_id = b.customer_id AND a.time_index - b.time_index BETWEEN 1 AND 6
GROUP BY a.customer_id, a.time_index, a.billed
HAVING count(*) >= 3 AND sum(b.billed) > 0 AND a.billed * count(*) > 3 * sum(b.billed)
