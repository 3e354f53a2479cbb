"""Pluggable per-row components: PDF decoders, text embedders and language models."""
