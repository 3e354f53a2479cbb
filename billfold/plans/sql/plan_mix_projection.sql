WITH RECURSIVE billed AS (
    SELECT customer_id, time_index, arg_max(plan, invoice_id) AS plan
    FROM @dated_invoices
    WHERE customer_id IS NOT NULL AND time_index IS NOT NULL AND plan_rank IS NOT NULL
    GROUP BY customer_id, time_index),
months AS (
    SELECT customer_id,
        unnest(range(min(time_index), (SELECT max(time_index) FROM billed) + 1)) AS time_index
    FROM billed
    GROUP BY customer_id),
steps AS (
    SELECT coalesce(plan, 'Unbilled') AS state,
        lead(coalesce(plan, 'Unbilled')) OVER (PARTITION BY customer_id ORDER BY time_index)
            AS target
    FROM months LEFT JOIN billed USING (customer_id, time_index)),
states AS (SELECT unnest(['Silver', 'Gold', 'Platinum', 'Unbilled']) AS state),
observed AS (
    SELECT state, target, count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM steps
    WHERE target IS NOT NULL
    GROUP BY state, target),
chances AS (
    FROM observed
    UNION ALL SELECT state, state, (state NOT IN (SELECT state FROM observed))::INT FROM states),
mix AS (
    SELECT 0 AS months_ahead, states.state, count(steps.state)::DOUBLE AS expected_customers
    FROM states LEFT JOIN steps ON steps.state = states.state AND target IS NULL
    GROUP BY states.state
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * chance)
    FROM mix JOIN chances USING (state)
    WHERE months_ahead < 24
    GROUP BY months_ahead, target)
FROM mix
