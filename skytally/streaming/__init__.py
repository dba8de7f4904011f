"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a ``StreamRunner``, which determines where results and
checkpoints are stored and whether the job stops once all available input is processed.
"""
