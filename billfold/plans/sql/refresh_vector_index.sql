WITH first_load AS (FROM invoices WHERE received_at < DATE '2024-07-01'),
first_wanted AS (WITH invoices AS (FROM first_load) FROM @summary_documents)
SELECT doc_id,
    CASE WHEN s.doc_id IS NULL AND a.doc_id IS NULL THEN NULL WHEN s.doc_id IS NULL THEN 'insert'
         WHEN a.doc_id IS NULL THEN 'delete' WHEN s.text = a.text THEN 'keep' ELSE 'update'
    END AS first_action,
    CASE WHEN a.doc_id IS NULL AND b.doc_id IS NULL THEN NULL WHEN a.doc_id IS NULL THEN 'insert'
         WHEN b.doc_id IS NULL THEN 'delete' WHEN a.text = b.text THEN 'keep' ELSE 'update'
    END AS second_action,
    b.text
FROM index_vectors s
FULL JOIN first_wanted a USING (doc_id)
FULL JOIN @summary_documents b USING (doc_id)
