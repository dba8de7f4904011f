"""Data sources: incoming CSV files, the message topic and Parquet tables."""
