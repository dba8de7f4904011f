"""Models of fares, distances, income and flight time. Predictive models are scored on held-out data."""
