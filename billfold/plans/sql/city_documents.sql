FROM @summary_documents WHERE kind = 'city'
