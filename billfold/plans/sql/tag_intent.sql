SELECT question_id, question, route FROM @asked_questions JOIN @route_questions USING (question_id)
