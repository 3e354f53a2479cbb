SELECT question_id, regexp_replace(
    replace(replace(translate(lower(question), '→_-', '   '), 'to', ' '), '  ', ' '),
    '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS normalized
FROM @asked_questions
