-- The offers that have an id and 64 finite numbers.
FROM incoming_vectors
WHERE doc_id IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
