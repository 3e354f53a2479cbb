SELECT normalized, count(*) AS count FROM @normalize_questions GROUP BY normalized
