WITH marked AS (
    SELECT *, plan IS DISTINCT FROM
        lag(plan) OVER (PARTITION BY customer_id ORDER BY time_index, invoice_id) AS starts
    FROM @dated_invoices
    WHERE customer_id IS NOT NULL AND plan IS NOT NULL AND time_index IS NOT NULL),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY time_index, invoice_id))
        ::BIGINT AS spell_no
    FROM marked)
SELECT customer_id, spell_no, plan, min(time_index) AS first_time, max(time_index) AS last_time,
    lead(min(time_index)) OVER (PARTITION BY customer_id ORDER BY spell_no) AS next_time,
    count(*) AS n_invoices, coalesce(sum(bill_due), 0)::DECIMAL(28, 2) AS revenue
FROM numbered
GROUP BY customer_id, spell_no, plan
