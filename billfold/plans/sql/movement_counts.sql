SELECT period, direction, count(invoice_id) AS n_events,
    count(*) FILTER (abs(plan_change) = 1) AS n_one_step,
    count(DISTINCT customer_id) AS n_customers
FROM (SELECT period, unnest(['upgrade', 'downgrade']) AS direction FROM @report_periods)
LEFT JOIN @billing_events
    ON movement_type = direction AND period IN ('all', billing_year::VARCHAR)
GROUP BY period, direction
