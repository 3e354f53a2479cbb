WITH mentions AS (
    SELECT question_id, unnest(ids) AS customer_id, generate_subscripts(ids, 1) AS place
    FROM (SELECT *, regexp_extract_all(question, 'CUST[0-9]+') AS ids FROM @asked_questions)),
named AS (SELECT question_id, customer_id, min(place) AS place FROM mentions GROUP BY ALL)
SELECT question_id, count(*)::INT AS n_named, count(text)::INT AS n_found,
    coalesce(string_agg(text, chr(10) ORDER BY place), 'No relevant context found.') AS context
FROM named LEFT JOIN index_vectors ON doc_id = 'customer:' || customer_id
GROUP BY question_id
