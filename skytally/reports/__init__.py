"""Batch reports on fares, income, routes and flights. Each takes DataFrames and returns one without writing output."""
