-- Brute force, for checking small tables: every usable document ranked for every saved question.
WITH asked AS (FROM saved_questions WHERE len(list_filter(embedding, lambda x: isfinite(x))) = 64),
stored AS (FROM index_vectors WHERE len(list_filter(embedding, lambda x: isfinite(x))) = 64),
pairs AS (
    SELECT question_id, doc_id, text,
        list_sum(list_transform(
            list_zip(q.embedding, d.embedding),
            lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) ** 2)) AS distance
    FROM asked q JOIN stored d ON len(q.embedding) = len(d.embedding)
    WHERE len(q.embedding) = 64)
SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, doc_id) AS rank FROM pairs
