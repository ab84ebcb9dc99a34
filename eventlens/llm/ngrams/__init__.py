"""Text scoring with an n-gram language model built from corpus-wide counts."""
