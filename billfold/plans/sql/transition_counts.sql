WITH pairs AS (
    SELECT period,
        unnest(['Silver', 'Silver', 'Gold', 'Gold', 'Platinum', 'Platinum']) AS from_plan,
        unnest(['Gold', 'Platinum', 'Silver', 'Platinum', 'Silver', 'Gold']) AS to_plan
    FROM @report_periods),
counts AS (
    SELECT period, from_plan, to_plan, count(invoice_id) AS n_events,
        count(DISTINCT customer_id) AS n_customers
    FROM pairs LEFT JOIN @billing_events
        ON prev_plan = from_plan AND plan = to_plan AND period IN ('all', billing_year::VARCHAR)
    GROUP BY period, from_plan, to_plan)
SELECT a.*, a.n_events + b.n_events AS n_either_way
FROM counts a JOIN counts b
    ON a.period = b.period AND a.from_plan = b.to_plan AND a.to_plan = b.from_plan
