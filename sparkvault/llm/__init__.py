"""Preparing text and vectors for training language models: filtering, near-duplicate detection,
personal-data spans, tokenization, packing, sharding and vector search."""
