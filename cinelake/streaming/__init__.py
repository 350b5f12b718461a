"""Structured Streaming form of the enrichment upsert."""
