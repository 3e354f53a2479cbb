-- Each question once, with its lower-case text.
SELECT DISTINCT question_id, question, asked_at, lower(coalesce(question, '')) AS lowered,
    NOT regexp_matches(lowered, '[^ \t\n\v\f\r]') AS is_blank
FROM questions
