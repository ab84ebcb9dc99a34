"""Near-duplicate detection and clustering for texts and embeddings."""
