SELECT e.invoice_id, e.customer_id, e.transition, e.time_index,
    coalesce(sum(n_bills) FILTER (m.time_index < e.time_index), 0)::BIGINT AS n_before,
    (sum(billed) FILTER (m.time_index < e.time_index))::DOUBLE / n_before AS avg_before,
    coalesce(sum(n_bills) FILTER (m.time_index > e.time_index), 0)::BIGINT AS n_after,
    (sum(billed) FILTER (m.time_index > e.time_index))::DOUBLE / n_after AS avg_after
FROM @billing_events e JOIN @customer_month_totals m
    ON m.customer_id = e.customer_id AND abs(m.time_index - e.time_index) <= 3
WHERE e.plan_change <> 0
GROUP BY e.invoice_id, e.customer_id, e.transition, e.time_index
