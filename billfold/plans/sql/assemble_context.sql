SELECT question_id, question, context
FROM saved_questions JOIN @retrieve_context USING (question_id)
