FROM index_vectors
