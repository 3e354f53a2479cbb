WITH moves AS (FROM @billing_events WHERE abs(plan_change) = 1),
years AS @revenue_by_year
SELECT question_id, rule, coalesce(CASE rule
    WHEN 'movement' THEN concat(
        (SELECT count(*) FROM moves
         WHERE movement_type = direction AND (asked_year IS NULL OR billing_year = asked_year)
             AND (from_plan IS NULL OR contains(lower(transition), from_plan)
                                       AND contains(lower(transition), to_plan))),
        ' customers ', direction, 'd', ' from ' || from_plan || ' to ' || to_plan,
        ' in ' || asked_year, '.')
    WHEN 'cities' THEN concat(
        'The cities are: ', (SELECT string_agg(DISTINCT city, ', ' ORDER BY city) FROM invoices))
    WHEN 'year_revenue' THEN concat('Total revenue in ', asked_year, ' is ',
        coalesce((SELECT auto_revenue FROM years WHERE billing_year = asked_year), 0))
    WHEN 'best_year' THEN (
        SELECT concat('The highest revenue was in ', billing_year, ' with ', auto_revenue)
        FROM years WHERE is_auto_best)
    WHEN 'top_customer' THEN (
        SELECT concat('Customer ID ', customer_id,
                      ' is the highest contributor with total payment of ', total_paid)
        FROM @customer_revenue ORDER BY total_paid DESC, customer_id LIMIT 1)
    END, 'This analytical question is not supported yet.') AS answer
FROM @parse_questions
