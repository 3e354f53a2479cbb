SELECT question_id, question, a.asked_year AS strict_year, b.asked_year AS loose_year
FROM @asked_questions
JOIN @parse_questions_corrected a USING (question_id)
JOIN @parse_questions b USING (question_id)
