SELECT doc_id, kind, entity_key, text, embedding, offer_id
FROM (FROM index_vectors UNION ALL BY NAME FROM @valid_offers)
QUALIFY row_number() OVER (
    PARTITION BY doc_id ORDER BY embedded_at DESC NULLS LAST, offer_id DESC) = 1
