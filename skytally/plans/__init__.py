"""End-to-end pipelines that run jobs in sequence, starting each only after the previous one succeeds."""
