SELECT question_id,
    CASE WHEN is_blank THEN NULL
         WHEN regexp_matches(lowered, 'total revenue in|highest revenue|max revenue|which year'
             || '|how many|top customer|highest contributor') THEN 'ANALYTICAL'
         ELSE 'RAG' END AS route,
    CASE WHEN is_blank THEN NULL
         WHEN regexp_matches(lowered,
             'total revenue|highest revenue|which year|how many|top customer'
             || '|highest contributor|list|what all|all cities|show cities') THEN 'ANALYTICAL'
         ELSE 'RAG' END AS earlier_route
FROM @asked_questions
