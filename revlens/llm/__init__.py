"""Operators that prepare text, conversations and embeddings as training data for language models."""
