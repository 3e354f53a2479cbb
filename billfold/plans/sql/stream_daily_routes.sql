SELECT asked_at::DATE AS day, coalesce(route, 'BLANK') AS route, count(*) AS n_questions,
    coalesce(sum(length(question)), 0)::BIGINT AS n_characters
FROM @asked_questions JOIN @route_questions USING (question_id)
GROUP BY ALL
