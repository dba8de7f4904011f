"""Filtering and archiving crawled pages."""
