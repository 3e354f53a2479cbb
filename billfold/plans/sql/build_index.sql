FROM @summary_documents
