SELECT question_id, coalesce(CASE rule
    WHEN 'movement' THEN concat(n_events, ' customers ', direction, 'd',
        ' from ' || from_plan || ' to ' || to_plan, ' in ' || asked_year, '.')
    WHEN 'cities' THEN 'The cities are: ' || cities
    WHEN 'year_revenue' THEN 'Total revenue in ' || result_year || ' is ' || amount
    WHEN 'best_year' THEN 'The highest revenue was in ' || result_year || ' with ' || amount
    WHEN 'top_customer' THEN 'Customer ID ' || customer_id
        || ' is the highest contributor with total payment of ' || amount
    END, 'This analytical question is not supported yet.') AS answer
FROM @analytical_results_corrected JOIN @parse_questions_corrected USING (question_id, rule)
