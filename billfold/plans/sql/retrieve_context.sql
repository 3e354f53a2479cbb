SELECT question_id, count(doc_id)::INT AS n_hits,
    coalesce(string_agg(text, chr(10) ORDER BY rank), 'No relevant context found.') AS context
FROM saved_questions LEFT JOIN (FROM @document_ranking WHERE rank <= 5) USING (question_id)
GROUP BY question_id
