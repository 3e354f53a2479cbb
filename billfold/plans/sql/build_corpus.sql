SELECT doc_id, text FROM @summary_documents
