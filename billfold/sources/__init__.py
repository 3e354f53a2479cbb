"""Readers and writers. Schemas are always explicit, never inferred."""
