WITH parsed AS @parse_questions_corrected,
years AS @revenue_by_year,
best_customer AS (FROM @customer_revenue ORDER BY total_paid DESC, customer_id LIMIT 1),
moves AS (
    SELECT question_id, count(invoice_id) AS n_events, count(DISTINCT customer_id) AS n_customers
    FROM parsed LEFT JOIN @billing_events
        ON movement_type = direction AND (asked_year IS NULL OR billing_year = asked_year)
            AND (from_plan IS NULL OR lower(prev_plan) = from_plan AND lower(plan) = to_plan)
    WHERE rule = 'movement'
    GROUP BY question_id)
SELECT question_id, rule, n_events, n_customers,
    CASE WHEN rule = 'cities' THEN
        (SELECT coalesce(string_agg(DISTINCT city, ', ' ORDER BY city), '') FROM invoices)
    END AS cities,
    if(rule = 'year_revenue', asked_year, billing_year) AS result_year,
    customer_id,
    coalesce(revenue, total_paid, CASE WHEN rule = 'year_revenue' THEN 0 END) AS amount
FROM parsed
LEFT JOIN moves USING (question_id)
LEFT JOIN years
    ON rule = 'year_revenue' AND billing_year = asked_year OR rule = 'best_year' AND is_best
LEFT JOIN best_customer ON rule = 'top_customer'
