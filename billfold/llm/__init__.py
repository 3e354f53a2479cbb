"""Prepare a text corpus for LLM training: filtering, deduplication, redaction and tokenization."""
