SELECT count(*) AS n_indexed FROM index_vectors
