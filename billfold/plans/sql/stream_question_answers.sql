SELECT question_id, route, CASE WHEN route = 'ANALYTICAL' THEN answer END AS answer
FROM @route_questions JOIN @analytical_answers USING (question_id)
WHERE route IS NOT NULL
