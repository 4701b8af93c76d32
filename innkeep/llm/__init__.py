"""Operators that prepare text for training language models: scoring, counting, deduplicating,
redacting, fingerprinting, encoding and packing documents, linking tool calls, and vector search."""
