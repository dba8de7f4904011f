"""Jobs that ingest offer files into the raw zone, cleanse them into the clean zone, and maintain both zones."""
