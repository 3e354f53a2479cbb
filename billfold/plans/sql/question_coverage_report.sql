WITH wordings AS (
    SELECT route, rule, lowered, count(*) AS n
    FROM @asked_questions
    JOIN @route_questions USING (question_id)
    JOIN @parse_questions USING (question_id)
    WHERE NOT is_blank
    GROUP BY route, rule, lowered)
SELECT route, rule, sum(n)::BIGINT AS n_questions, sum(n) / sum(sum(n)) OVER () AS share,
    count(*) AS n_wordings, first(lowered ORDER BY n DESC, lowered) AS top_wording,
    max(n) AS top_count
FROM wordings
GROUP BY route, rule
