"""News retrieval: chunking, encoding, exact and approximate search, clustering and the semantic map."""
