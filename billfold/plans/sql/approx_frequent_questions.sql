SELECT trim(regexp_replace(lowered, '[ \t-\r]+', ' ', 'g'), ' ') AS wording, count(*) AS n_asked,
    (sum(count(*)) OVER ())::BIGINT AS n_total
FROM @asked_questions
WHERE NOT is_blank
GROUP BY wording
QUALIFY n_asked >= 0.003::DOUBLE * n_total
