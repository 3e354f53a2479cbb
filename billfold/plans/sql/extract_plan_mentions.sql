SELECT question_id, question, from_plan, to_plan
FROM @asked_questions JOIN @parse_questions_corrected USING (question_id)
WHERE rule = 'movement'
