WITH named AS (
    SELECT question_id, regexp_extract(question, 'CUST[0-9]+') AS customer_id,
        'customer:' || customer_id AS doc_id
    FROM saved_questions
    WHERE customer_id <> '')
SELECT question_id, customer_id, doc_id IN (SELECT doc_id FROM index_vectors) AS is_indexed,
    rank AS wanted_rank, coalesce(rank <= 5, false) AS is_hit
FROM named LEFT JOIN @document_ranking USING (question_id, doc_id)
