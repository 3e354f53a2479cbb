SELECT *, NULL::BIGINT AS offer_id FROM index_vectors
UNION ALL
SELECT doc_id, kind, entity_key, text, embedding, offer_id
FROM @valid_offers
WHERE doc_id NOT IN (SELECT doc_id FROM index_vectors)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY embedded_at, offer_id) = 1
