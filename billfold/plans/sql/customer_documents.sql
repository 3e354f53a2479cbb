FROM @summary_documents WHERE kind = 'customer'
