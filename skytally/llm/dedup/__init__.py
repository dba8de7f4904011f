"""Detect near-duplicate documents, duplicate spans and benchmark contamination."""
