SELECT 'doc_' || (row_number() OVER (ORDER BY kind, entity_key) - 1) AS doc_id, kind, entity_key
FROM @summary_documents
