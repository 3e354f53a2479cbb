SELECT question_id, rank::INT AS rank, doc_id, distance FROM @document_ranking WHERE rank <= 5
