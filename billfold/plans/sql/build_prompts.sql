SELECT question_id,
    'You are a telecom analytics assistant. Answer using ONLY the given context. '
        || 'If the answer is not in the context, say so.' AS system_message,
    concat_ws(chr(10), 'Context:', context, '', 'Question:', question) AS user_message
FROM @assemble_context
WHERE regexp_matches(question, '[^ \t-\r]')
